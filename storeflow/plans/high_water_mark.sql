-- Latest transaction creation time over all landed transaction documents, whole-second UTC text (DuckDB).
WITH created AS (
    SELECT unnest(json_extract_string(doc, '$.transactions[*].created_at')) AS created_at
    FROM transaction_pages
)
SELECT strftime(max(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ') AS last_created_at
FROM created
