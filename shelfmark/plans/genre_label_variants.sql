WITH cur_book AS (
  SELECT id, title, author_name, genre, release_year, stock, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) AS rn
    FROM book_feed) WHERE rn = 1),
g AS (
  SELECT genre, count(*) AS books,
         lower(regexp_replace(regexp_replace(genre, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM cur_book WHERE genre IS NOT NULL GROUP BY genre)
SELECT norm, genre, books FROM g
WHERE norm IN (SELECT norm FROM g GROUP BY norm HAVING count(*) > 1)
