SELECT file_name, row_no, CASE WHEN regexp_full_match(trim(id, ' '), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS id, title, author_name, genre,
       CASE WHEN regexp_full_match(trim(release_year, ' '), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(release_year, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS release_year, CASE WHEN regexp_full_match(trim(stock, ' '), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(stock, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS stock,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(left(trim(created_at, ' '), 19), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(created_at, ' '), '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(trim(created_at, ' '), '%d/%m/%Y %H:%M') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(left(trim(updated_at, ' '), 19), 'T', ' ') AS TIMESTAMP) WHEN regexp_full_match(trim(updated_at, ' '), '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN TRY_STRPTIME(trim(updated_at, ' '), '%d/%m/%Y %H:%M') END AS updated_at
FROM book_csv
