SELECT supplier_id, row_number() OVER (ORDER BY supplier_id) AS plan_no, kind, delivery, dlnr_text, dlnr_number
FROM plan
