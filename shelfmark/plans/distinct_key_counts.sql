SELECT 'book_feed' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS max_id FROM book_feed
UNION ALL
SELECT 'member_feed' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS max_id FROM member_feed
UNION ALL
SELECT 'rent_feed' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS max_id FROM rent_feed
