-- Per fired life event: number of advice items and the catalogue products the advice names.
WITH e AS (
  SELECT a.customer_id, TRY_CAST(l.date AS DATE) AS d, CAST(l.amount AS DECIMAL(18,2)) AS amt,
         l.description, COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
), f AS (
  SELECT *,
    (t LIKE '%stamp duty%' OR t LIKE '%sdlt%' OR t LIKE '%conveyancing%' OR t LIKE '%solicitor%'
     OR t LIKE '%land registry%') AS is_house,
    (t LIKE '%mortgage%' AND amt < 0) AS is_mortgage,
    (t LIKE '%childcare%' OR t LIKE '%nursery%' OR t LIKE '%creche%' OR t LIKE '%childminder%'
     OR t LIKE '%baby essentials%' OR t LIKE '%mothercare%' OR t LIKE '%mamas & papas%'
     OR t LIKE '%nappies%' OR t LIKE '%baby gear%') AS is_care,
    (t LIKE '%school fees%' OR t LIKE '%private school%' OR t LIKE '%prep school%' OR t LIKE '%uniform%'
     OR t LIKE '%school dinners%') AS is_school,
    ((t LIKE '%probate%' OR t LIKE '%estate%' OR t LIKE '%inheritance%' OR t LIKE '%bequest%'
      OR t LIKE '%legal settlement%' OR t LIKE '%insurance payout%' OR t LIKE '%redundancy%'
      OR t LIKE '%compensation%') AND amt > 0) AS is_windfall,
    (amt > 0 AND NOT (t LIKE '%interest%' OR t LIKE '%dividend%' OR t LIKE '%bonus%' OR t LIKE '%transfer%')) AS is_base,
    (amt > 0 AND NOT (t LIKE '%salary%' OR t LIKE '%payroll%' OR t LIKE '%pension%' OR t LIKE '%wage%'
                      OR t LIKE '%freelance%')) AS not_pay,
    ((t LIKE '%pension%' OR t LIKE '%annuity%' OR t LIKE '%drawdown%' OR t LIKE '%retirement%') AND amt < 0) AS is_retire,
    (amt > 0 AND (t LIKE '%salary%' OR t LIKE '%payroll%' OR t LIKE '%wage%' OR t LIKE '%income%')) AS is_pay
  FROM e
), base AS (
  SELECT customer_id, SUM(amt) FILTER (WHERE is_base) AS b, bool_or(is_windfall) AS wf FROM f GROUP BY 1
), pay AS (
  SELECT customer_id, amt, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, amt) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS n
  FROM f WHERE is_pay
), income AS (
  SELECT customer_id FROM (
    SELECT customer_id, ANY_VALUE(n) AS n, SUM(amt) FILTER (WHERE rn <= n // 2) AS fs,
           SUM(amt) FILTER (WHERE rn > n - n // 2) AS ls
    FROM pay GROUP BY 1) WHERE n >= 2 AND abs(ls - fs) * 5 > fs
), fired AS (
  SELECT customer_id, 1 AS k, 'house_purchase' AS event FROM f GROUP BY 1 HAVING bool_or(is_house)
  UNION ALL SELECT customer_id, 2, 'new_mortgage' FROM f GROUP BY 1
            HAVING NOT bool_or(is_house) AND bool_or(COALESCE(is_mortgage, false))
  UNION ALL SELECT customer_id, 3, 'childcare' FROM f GROUP BY 1 HAVING bool_or(is_care)
  UNION ALL SELECT customer_id, 4, 'school' FROM f GROUP BY 1 HAVING bool_or(is_school)
  UNION ALL SELECT customer_id, 5, 'windfall' FROM f GROUP BY 1 HAVING bool_or(COALESCE(is_windfall, false))
  UNION ALL SELECT DISTINCT f.customer_id, 6, 'large_credit' FROM f JOIN base USING (customer_id)
            WHERE NOT COALESCE(base.wf, false) AND base.b > 0 AND f.not_pay AND f.amt * 3 > base.b * 4
  UNION ALL SELECT customer_id, 7, 'income_change' FROM income
  UNION ALL SELECT customer_id, 8, 'retirement' FROM f GROUP BY 1 HAVING bool_or(COALESCE(is_retire, false))
), advice AS (
  SELECT * FROM (VALUES
    ('house_purchase', 5, ['BP014', 'BP011']), ('new_mortgage', 5, ['BP014', 'BP011']),
    ('childcare', 5, ['BP007', 'BP010']), ('school', 3, ['BP007', 'BP009']),
    ('windfall', 5, ['BP004', 'BP005', 'BP009']), ('large_credit', 5, ['BP004', 'BP005', 'BP009']),
    ('income_change', 4, ['BP010']), ('retirement', 5, ['BP005', 'BP008'])) AS t(event, action_count, product_ids)
), catalogue AS (
  SELECT map_from_entries(list((product_id, name))) AS names FROM bank_products
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY k) AS INTEGER) AS event_no,
       fired.event, CAST(a.action_count AS INTEGER) AS action_count, a.product_ids,
       list_transform(a.product_ids, lambda p: map_extract(c.names, p)[1]) AS product_names
FROM fired JOIN advice a ON a.event = fired.event CROSS JOIN catalogue c
