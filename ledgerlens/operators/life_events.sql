-- Every fired life event per customer, numbered in detector order, with its evidence entries.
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
), fm AS (
  SELECT customer_id, d, amt, description FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, amt, description) AS rn
    FROM f WHERE is_mortgage) WHERE rn = 1
), base AS (
  SELECT customer_id, SUM(amt) FILTER (WHERE is_base) AS b, bool_or(is_windfall) AS wf FROM f GROUP BY 1
), large AS (
  SELECT f.customer_id, f.d, f.amt, f.description FROM f JOIN base USING (customer_id)
  WHERE NOT base.wf AND base.b > 0 AND f.not_pay AND f.amt * 3 > base.b * 4
), pay AS (
  SELECT customer_id, amt, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, amt, description, account_id) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS n
  FROM (SELECT f.*, NULL AS account_id FROM f WHERE is_pay)
), income AS (
  SELECT customer_id FROM (
    SELECT customer_id, ANY_VALUE(n) AS n, SUM(amt) FILTER (WHERE rn <= n // 2) AS fs,
           SUM(amt) FILTER (WHERE rn > n - n // 2) AS ls
    FROM pay GROUP BY 1) WHERE n >= 2 AND abs(ls - fs) * 5 > fs
), ev AS (
  SELECT customer_id, 1 AS k, 'house_purchase' AS event, 'High' AS confidence,
         list({'entry_date': d, 'description': description, 'amount': amt} ORDER BY last, d, amt NULLS FIRST, description NULLS FIRST) AS evidence
  FROM (SELECT customer_id, d, amt, description, false AS last FROM f WHERE is_house
        UNION ALL SELECT fm.*, true FROM fm WHERE fm.customer_id IN (SELECT customer_id FROM f WHERE is_house))
  GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 2, 'new_mortgage', 'Medium', [{'entry_date': d, 'description': description, 'amount': amt}]
  FROM fm WHERE customer_id NOT IN (SELECT customer_id FROM f WHERE is_house)
  UNION ALL
  SELECT customer_id, 3, 'childcare',
         CASE WHEN COUNT(*) FILTER (WHERE amt < 0) >= 2 THEN 'High' ELSE 'Medium' END,
         COALESCE(list({'entry_date': d, 'description': description, 'amount': amt}
                       ORDER BY d, amt NULLS FIRST, description NULLS FIRST) FILTER (WHERE amt < 0), [])
  FROM f WHERE is_care GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 4, 'school', 'Medium',
         list({'entry_date': d, 'description': description, 'amount': amt} ORDER BY d, amt NULLS FIRST, description NULLS FIRST)
  FROM f WHERE is_school GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 5, 'windfall', 'High',
         list({'entry_date': d, 'description': description, 'amount': amt} ORDER BY d, amt, description NULLS FIRST)
  FROM f WHERE is_windfall GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 6, 'large_credit', 'Medium',
         list({'entry_date': d, 'description': description, 'amount': amt} ORDER BY d, amt, description NULLS FIRST)
  FROM large GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 7, 'income_change', 'Medium', [] FROM income
  UNION ALL
  SELECT customer_id, 8, 'retirement', 'Medium',
         list({'entry_date': d, 'description': description, 'amount': amt} ORDER BY d DESC, amt ASC, description ASC)[1:3]
  FROM f WHERE is_retire GROUP BY customer_id
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY k) AS INTEGER) AS event_no,
       event, confidence, evidence
FROM ev
