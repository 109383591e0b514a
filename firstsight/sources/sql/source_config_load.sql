-- uses: config
SELECT *, database_name || '_read' AS catalog_name FROM config
