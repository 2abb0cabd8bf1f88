-- payment_cohorts: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
pay AS (
  SELECT Practice_Code, Metric_Value, Contract_Type, Dispensing_Practice, Practice_Rurality FROM (
    SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Effective_Snapshot_Date DESC, Metric_Value DESC NULLS LAST,
           Contract_Type ASC NULLS FIRST, Dispensing_Practice ASC NULLS FIRST, Practice_Rurality ASC NULLS FIRST) AS rn
    FROM practice_payments WHERE Metric = 'Average payments per registered patient') t
  WHERE rn = 1
),
ep AS (
  SELECT p.*, y.Metric_Value, y.Practice_Code IS NOT NULL AS paid FROM panel p LEFT JOIN pay y ON p.GP_Practice_Code = y.Practice_Code
),
base AS (
  SELECT GP_Practice_Code, AVG(Metric_Value) AS Payment FROM ep
  WHERE Period = (SELECT MIN(Period) FROM ep WHERE paid) GROUP BY GP_Practice_Code
),
ranked AS (
  SELECT GP_Practice_Code, Payment,
         CASE WHEN Payment IS NOT NULL THEN ntile(10) OVER (PARTITION BY Payment IS NULL ORDER BY Payment, GP_Practice_Code) END AS Payment_Decile
  FROM base
),
lab AS (
  SELECT Payment_Decile,
         'D' || CAST(Payment_Decile AS VARCHAR) || ' (£' || regexp_replace(regexp_replace(printf('%.2f', MIN(Payment)), '0+$', ''), '\.$', '')
         || '–£' || regexp_replace(regexp_replace(printf('%.2f', MAX(Payment)), '0+$', ''), '\.$', '') || ')' AS Decile_Label
  FROM ranked WHERE Payment_Decile IS NOT NULL GROUP BY Payment_Decile
),
cohort AS (
  SELECT ep.GP_Practice_Code, ep.Period, ep.Total_Size, r.Payment, r.Payment_Decile, l.Decile_Label
  FROM ep LEFT JOIN ranked r ON ep.GP_Practice_Code = r.GP_Practice_Code LEFT JOIN lab l ON r.Payment_Decile = l.Payment_Decile
)
SELECT * FROM cohort
