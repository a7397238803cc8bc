-- crawl files without product documents, and why
SELECT file_name,
       CASE WHEN regexp_full_match(content, '[ \t\n\r]*') THEN 'empty'
            WHEN json_valid(content) THEN 'not_documents' ELSE 'invalid_json' END AS reason
FROM crawl_files
WHERE NOT json_valid(content) OR json_type(content) NOT IN ('OBJECT', 'ARRAY')
