-- Customer type by name, credit label and tax id; first rule wins.
SELECT c.customer_id, c.tax_id, c.name,
  CASE WHEN starts_with(c.name, 'ZENTIKPAY') OR starts_with(c.name, 'VOLQRA')
            OR c.name = 'ORBELPAGO SETTLEMENT' THEN 'GATEWAY'
       WHEN starts_with(c.name, 'TIANGUIX') OR contains(c.name, 'BAZAR EN LINEA') THEN 'MARKETPLACE'
       WHEN k.credit_label = 'FILIAL' THEN 'SUBSIDIARY'
       WHEN c.tax_id IS NULL THEN 'NO_TAX_ID'
       WHEN c.tax_id IN ('GEN010101000', 'GEX010101000') THEN 'GENERIC'
       ELSE 'STANDARD' END AS customer_type
FROM customers c LEFT JOIN credit k ON k.customer_id = c.customer_id
