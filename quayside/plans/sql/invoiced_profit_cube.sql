WITH c AS (SELECT customer_id, arg_max(delivery_city_id, valid_from) AS city_id FROM buyer_versions GROUP BY customer_id),
g AS (SELECT city_id, arg_max(country_name, valid_from) AS country_name, arg_max(state_province_code, valid_from) AS state_province_code
      FROM geo_cities GROUP BY city_id),
x AS (SELECT country_name, state_province_code, city_id, year(invoice_date)::INT AS year, date_trunc('month', invoice_date)::DATE AS month,
             extended_price - tax_amount AS net, line_profit, customer_id
      FROM invoice_lines JOIN (SELECT DISTINCT * FROM invoices WHERE NOT is_credit_note) USING (invoice_id)
      JOIN c USING (customer_id) JOIN g USING (city_id))
SELECT country_name, state_province_code, city_id, year, month, sum(net) AS net, sum(line_profit) AS profit,
       count(DISTINCT customer_id) AS n_customers
FROM x
GROUP BY GROUPING SETS (
  (country_name, state_province_code, city_id, year, month), (country_name, state_province_code, city_id, year),
  (country_name, state_province_code, city_id), (country_name, state_province_code, year, month),
  (country_name, state_province_code, year), (country_name, state_province_code), (country_name, year, month),
  (country_name, year), (country_name), (year, month), (year), ())
HAVING count(*) > 0
