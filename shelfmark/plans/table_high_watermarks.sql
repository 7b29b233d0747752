SELECT 'book_feed' AS table_name, 'created_at' AS column_name, coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'updated_at' AS column_name, coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM book_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'created_at' AS column_name, coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'updated_at' AS column_name, coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM member_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'created_at' AS column_name, coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'updated_at' AS column_name, coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') AS watermark FROM rent_feed
