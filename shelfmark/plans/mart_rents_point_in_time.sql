WITH marks_rent AS (
  SELECT extracted_at, greatest(TIMESTAMP '1970-01-01 00:00:00', max(max(updated_at)) OVER (
           ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM rent_feed GROUP BY extracted_at),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent USING (extracted_at) WHERE f.updated_at > mark),
versions_rent AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at
  FROM (SELECT * FROM staged_rent QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) = 1)),
marks_book AS (
  SELECT extracted_at, greatest(TIMESTAMP '1970-01-01 00:00:00', max(max(updated_at)) OVER (
           ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM book_feed GROUP BY extracted_at),
staged_book AS (
  SELECT f.* FROM book_feed f JOIN marks_book USING (extracted_at) WHERE f.updated_at > mark),
versions_book AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at
  FROM (SELECT * FROM staged_book QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) = 1)),
marks_member AS (
  SELECT extracted_at, greatest(TIMESTAMP '1970-01-01 00:00:00', max(max(updated_at)) OVER (
           ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM member_feed GROUP BY extracted_at),
staged_member AS (
  SELECT f.* FROM member_feed f JOIN marks_member USING (extracted_at) WHERE f.updated_at > mark),
versions_member AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at
  FROM (SELECT * FROM staged_member QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC) = 1))
SELECT r.id, r.book_id, r.library_member_id, r.rent_date,
       b.title AS book_title, b.genre, b.stock, m.name AS renter_name
FROM versions_rent r
LEFT JOIN versions_book b ON b.id = r.book_id AND b.updated_at <= r.rent_date AND (b.next_at IS NULL OR r.rent_date < b.next_at)
LEFT JOIN versions_member m ON m.id = r.library_member_id AND m.updated_at <= r.rent_date AND (m.next_at IS NULL OR r.rent_date < m.next_at)
WHERE r.next_at IS NULL
