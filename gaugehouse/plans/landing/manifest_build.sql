SELECT f.dataset_id, source_url, retrieved_at, sha256(file_bytes) AS sha256, license, data_owner,
       if(m.dataset_id IS NULL, 'unlisted', m.status) AS status
FROM raw_file f LEFT JOIN dataset_manifest m ON m.dataset_id = f.dataset_id
WHERE NOT EXISTS (FROM dataset_manifest c WHERE c.dataset_id = f.dataset_id AND c.sha256 != '')
QUALIFY row_number() OVER (
    PARTITION BY f.dataset_id
    ORDER BY retrieved_at DESC NULLS LAST, source_url DESC NULLS LAST, license DESC NULLS LAST,
             data_owner DESC NULLS LAST, m.status DESC NULLS LAST) = 1
