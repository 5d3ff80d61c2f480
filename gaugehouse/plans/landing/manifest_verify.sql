WITH files AS (
    SELECT dataset_id, sha256(file_bytes) AS digest, octet_length(file_bytes) AS byte_count,
           nullif(min(dataset_id) OVER (PARTITION BY file_bytes), dataset_id) AS copy_of
    FROM raw_file
)
SELECT dataset_id,
       CASE WHEN count(m.dataset_id) = 0 THEN 'unlisted'
            WHEN byte_count IS NULL THEN 'file_missing'
            WHEN bool_or(lower(m.sha256) = digest) THEN 'verified'
            WHEN bool_and(coalesce(m.sha256, '') = '') THEN 'no_checksum'
            ELSE 'mismatch' END AS verdict,
       count(m.dataset_id) AS entry_count, byte_count, copy_of
FROM files FULL JOIN dataset_manifest m USING (dataset_id)
WHERE dataset_id IS NOT NULL
GROUP BY dataset_id, byte_count, copy_of
