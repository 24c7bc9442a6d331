SELECT *
FROM freight_invoices
WHERE modified_at BETWEEN TIMESTAMP '2019-04-18' AND TIMESTAMP '2019-04-25'
