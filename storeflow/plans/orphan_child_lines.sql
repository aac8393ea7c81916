-- Child lines of bulk exports whose parent id is the id of no line of the same export (DuckDB).
WITH lines AS (
    SELECT 'order_export_lines' AS source, export_id, line_no, line FROM order_export_lines
    UNION ALL
    SELECT 'refund_export_lines', export_id, line_no, line FROM refund_export_lines
    UNION ALL
    SELECT 'discount_export_lines', export_id, line_no, line FROM discount_export_lines
),
parsed AS (
    SELECT source, export_id, line_no,
           json_extract_string(line, '$.id') AS id,
           json_extract_string(line, '$.__parentId') AS parent_id
    FROM lines
    WHERE line <> ''
)
SELECT DISTINCT c.source, c.export_id, c.line_no, c.parent_id, c.id AS child_id
FROM parsed c
WHERE c.parent_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM parsed p
      WHERE p.source = c.source AND p.export_id = c.export_id AND p.id = c.parent_id
  )
