-- The texts of the postings as they must come back from CSV, where empty text and null are one.
SELECT job_id::VARCHAR AS job_id,
       nullif(title, '') AS title,
       nullif(description, '') AS description,
       nullif(fraudulent, '') AS fraudulent
FROM job_postings
