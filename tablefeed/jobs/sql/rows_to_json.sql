WITH ${invoices}
SELECT invoice_id, '{' || array_to_string(pairs, ',') || '}' AS value
FROM invoices
