SELECT supplier_id, table_name, v['dlnr'] AS dlnr, count(*) AS row_count,
    coalesce(list_max(owners) > supplier_id, false) AS purged_later
FROM valid_rows
WHERE v['dlnr'] IS NOT NULL AND NOT list_contains(owners, supplier_id)
GROUP BY ALL
