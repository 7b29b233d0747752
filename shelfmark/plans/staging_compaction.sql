WITH marks_rent AS (
  SELECT extracted_at, greatest(TIMESTAMP '1970-01-01 00:00:00', max(max(updated_at)) OVER (
           ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM rent_feed GROUP BY extracted_at),
staged_rent AS (
  SELECT f.* FROM rent_feed f JOIN marks_rent USING (extracted_at) WHERE f.updated_at > mark)
SELECT id, book_id, library_member_id, rent_date, return_date, created_at, updated_at FROM staged_rent
