SELECT job_id, key AS supplier_id, (value ->> 'rows')::BIGINT AS rows_loaded,
    lag(rows_loaded) OVER (PARTITION BY key ORDER BY job_id) AS previous_rows,
    coalesce(2 * rows_loaded < previous_rows, false) AS shrunk
FROM batches, json_each(saved, '$.by_supplier')
WHERE json_type(value, '$.rows') IN ('BIGINT', 'UBIGINT')
