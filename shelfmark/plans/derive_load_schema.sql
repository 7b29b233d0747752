WITH t AS (SELECT file_name, 'id' AS column_name, CAST(1 AS BIGINT) AS position,
  CASE WHEN count(id) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE id IS NOT NULL AND regexp_full_match(trim(id, ' '), '^[+-]?[0-9]+$')) = count(id) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE id IS NOT NULL AND regexp_full_match(trim(id, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(id) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE id IS NOT NULL AND regexp_full_match(trim(id, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(id, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(id) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(id) AS non_null, count(*) - count(id) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'title' AS column_name, CAST(2 AS BIGINT) AS position,
  CASE WHEN count(title) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE title IS NOT NULL AND regexp_full_match(trim(title, ' '), '^[+-]?[0-9]+$')) = count(title) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE title IS NOT NULL AND regexp_full_match(trim(title, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(title) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE title IS NOT NULL AND regexp_full_match(trim(title, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(title, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(title) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(title) AS non_null, count(*) - count(title) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'author_name' AS column_name, CAST(3 AS BIGINT) AS position,
  CASE WHEN count(author_name) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE author_name IS NOT NULL AND regexp_full_match(trim(author_name, ' '), '^[+-]?[0-9]+$')) = count(author_name) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE author_name IS NOT NULL AND regexp_full_match(trim(author_name, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(author_name) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE author_name IS NOT NULL AND regexp_full_match(trim(author_name, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(author_name, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(author_name) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(author_name) AS non_null, count(*) - count(author_name) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'genre' AS column_name, CAST(4 AS BIGINT) AS position,
  CASE WHEN count(genre) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE genre IS NOT NULL AND regexp_full_match(trim(genre, ' '), '^[+-]?[0-9]+$')) = count(genre) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE genre IS NOT NULL AND regexp_full_match(trim(genre, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(genre) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE genre IS NOT NULL AND regexp_full_match(trim(genre, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(genre, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(genre) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(genre) AS non_null, count(*) - count(genre) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'release_year' AS column_name, CAST(5 AS BIGINT) AS position,
  CASE WHEN count(release_year) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE release_year IS NOT NULL AND regexp_full_match(trim(release_year, ' '), '^[+-]?[0-9]+$')) = count(release_year) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE release_year IS NOT NULL AND regexp_full_match(trim(release_year, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(release_year) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE release_year IS NOT NULL AND regexp_full_match(trim(release_year, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(release_year, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(release_year) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(release_year) AS non_null, count(*) - count(release_year) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'stock' AS column_name, CAST(6 AS BIGINT) AS position,
  CASE WHEN count(stock) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE stock IS NOT NULL AND regexp_full_match(trim(stock, ' '), '^[+-]?[0-9]+$')) = count(stock) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE stock IS NOT NULL AND regexp_full_match(trim(stock, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(stock) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE stock IS NOT NULL AND regexp_full_match(trim(stock, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(stock, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(stock) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(stock) AS non_null, count(*) - count(stock) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'created_at' AS column_name, CAST(7 AS BIGINT) AS position,
  CASE WHEN count(created_at) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE created_at IS NOT NULL AND regexp_full_match(trim(created_at, ' '), '^[+-]?[0-9]+$')) = count(created_at) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE created_at IS NOT NULL AND regexp_full_match(trim(created_at, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(created_at) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE created_at IS NOT NULL AND regexp_full_match(trim(created_at, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(created_at, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(created_at) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(created_at) AS non_null, count(*) - count(created_at) AS nulls
FROM book_csv GROUP BY file_name
UNION ALL
SELECT file_name, 'updated_at' AS column_name, CAST(8 AS BIGINT) AS position,
  CASE WHEN count(updated_at) = 0 THEN 'STRING'
       WHEN count(*) FILTER (WHERE updated_at IS NOT NULL AND regexp_full_match(trim(updated_at, ' '), '^[+-]?[0-9]+$')) = count(updated_at) THEN 'BIGINT'
       WHEN count(*) FILTER (WHERE updated_at IS NOT NULL AND regexp_full_match(trim(updated_at, ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) = count(updated_at) THEN 'DOUBLE'
       WHEN count(*) FILTER (WHERE updated_at IS NOT NULL AND regexp_full_match(trim(updated_at, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$')
                             AND TRY_CAST(replace(left(trim(updated_at, ' '), 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL) = count(updated_at) THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  count(updated_at) AS non_null, count(*) - count(updated_at) AS nulls
FROM book_csv GROUP BY file_name)
SELECT file_name, column_name, position,
       CASE WHEN column_name IN ('created_at', 'updated_at') THEN 'TIMESTAMP_NTZ' ELSE inferred_type END AS data_type,
       (CASE WHEN column_name IN ('created_at', 'updated_at') THEN 'TIMESTAMP_NTZ' ELSE inferred_type END) <> 'STRING' AND nulls = 0 AS required
FROM t
