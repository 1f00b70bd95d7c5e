SELECT code_id, type_label, type_label || ' - ' || billing_code AS default_description,
       count(d.bill_type) AS list_entries, count(DISTINCT d.description) AS distinct_texts,
       max(d.description) AS listed_description
FROM billing_codes
LEFT JOIN (VALUES ('SEC', 'Single Event Charges'), ('ACR', 'Account Corrections'),
                  ('SUB', 'Subscription Plans'), ('ADD', 'Line Add-ons')) names(bill_type, type_label) USING (bill_type)
LEFT JOIN code_descriptions d USING (billing_code, bill_type)
GROUP BY ALL
