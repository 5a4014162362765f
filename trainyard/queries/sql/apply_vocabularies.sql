WITH payments AS (FROM $train_vocabularies WHERE feature = 'payment_type'),
     companies AS (FROM $train_vocabularies WHERE feature = 'company')
SELECT unique_key, split,
       coalesce(payments.token_id, (SELECT count(*) FROM payments)
           + ('0x' || substr(md5(coalesce(payment_type, '')), 1, 13))::BIGINT % 10) AS payment_type_xf,
       coalesce(companies.token_id, (SELECT count(*) FROM companies)
           + ('0x' || substr(md5(coalesce(company, '')), 1, 13))::BIGINT % 10) AS company_xf
FROM $split_trips
LEFT JOIN payments ON payment_type = payments.token
LEFT JOIN companies ON company = companies.token
