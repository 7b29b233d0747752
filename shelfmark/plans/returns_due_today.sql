WITH rents AS (
  SELECT * FROM rent_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1),
books AS (
  SELECT * FROM book_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1),
members AS (
  SELECT * FROM member_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1)
SELECT r.id, strftime(r.return_date, '%Y-%m-%d %H:%M:%S') AS due_at, b.title AS book_title, m.name AS renter_name
FROM rents r LEFT JOIN books b ON b.id = r.book_id LEFT JOIN members m ON m.id = r.library_member_id
WHERE CAST(r.return_date AS DATE) = DATE '2024-02-16'
