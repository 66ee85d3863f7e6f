-- Uploads reusing an earlier upload's file name, with the first upload and whether the body changed.
WITH ordered AS (
    SELECT upload_id, file_name, body,
           row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) - 1 AS before,
           first_value(upload_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS first_id,
           first_value(body) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS first_body
    FROM csv_files)
SELECT upload_id, file_name, first_id AS first_upload_id, CAST(before AS BIGINT) AS uploads_before,
       body <> first_body AS body_changed
FROM ordered WHERE before > 0
