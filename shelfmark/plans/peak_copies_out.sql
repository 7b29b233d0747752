WITH rents AS (
  SELECT * FROM rent_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1),
books AS (
  SELECT * FROM book_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1),
outs AS (
  SELECT id, book_id, rent_date, return_date FROM rents
  WHERE book_id IS NOT NULL AND rent_date IS NOT NULL AND (return_date IS NULL OR return_date > rent_date)),
levels AS (  -- the number out can only reach its peak when a copy goes out
  SELECT a.book_id, a.rent_date, count(DISTINCT b.id) AS level
  FROM outs a JOIN outs b ON b.book_id = a.book_id AND b.rent_date <= a.rent_date
                         AND (b.return_date IS NULL OR a.rent_date < b.return_date)
  GROUP BY ALL),
top AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY level DESC, rent_date) = 1)
SELECT book_id, level AS peak, rent_date AS peak_from, stock,
       CASE WHEN stock IS NOT NULL THEN greatest(level - stock, 0) END AS shortage
FROM top LEFT JOIN books ON books.id = book_id
