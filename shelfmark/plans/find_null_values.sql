SELECT 'book_feed' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE title IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'author_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE author_name IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'genre' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE genre IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'release_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE release_year IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'stock' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE stock IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'book_feed' AS table_name, 'extracted_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count FROM book_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'date_of_birth' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'member_feed' AS table_name, 'extracted_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count FROM member_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'book_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE book_id IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'library_member_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE library_member_id IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'rent_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE rent_date IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'return_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE return_date IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM rent_feed
UNION ALL
SELECT 'rent_feed' AS table_name, 'extracted_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count FROM rent_feed
