WITH entries AS (
    SELECT job_id, saved, place,
        if(has_plan, entry ->> 'id', entry ->> '$') AS supplier_id, coalesce(entry ->> 'kind', 'folder') AS kind,
        coalesce(try_cast(saved ->> 'truncate_first' AS BOOLEAN), false) AS empty_first,
        coalesce(try_cast(saved ->> 'truncated_at_start' AS BOOLEAN), false) AS emptied
    FROM (SELECT *, json_array_length(saved, 'supplier_plan') > 0 AS has_plan FROM batches),
        unnest(if(has_plan, json_extract(saved, '$.supplier_plan[*]'), json_extract(saved, '$.suppliers[*]')))
        WITH ORDINALITY AS listed(entry, place)
    WHERE status IS DISTINCT FROM 'completed'
)
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY place))::INT AS step_no, supplier_id, kind,
    step_no = 1 AND empty_first AND NOT emptied AS truncate_now,
    NOT empty_first OR (step_no = 1 AND emptied) AS purge_first
FROM entries
WHERE place > coalesce(try_cast(saved ->> 'index' AS BIGINT), 0) AND NOT contains(lower(supplier_id), '_logistics')
