WITH sizes AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(sum(Size) AS BIGINT) AS Total_Size
  FROM patient_list GROUP BY ALL
)
SELECT s.GP_Practice_Code, s.Period, s.Total_Size, p.Effective_Snapshot_Date AS payment_date,
       p.Metric_Value, p.Contract_Type, p.Dispensing_Practice, p.Practice_Rurality
FROM sizes s
LEFT JOIN practice_payments p
  ON p.Practice_Code = s.GP_Practice_Code AND p.Effective_Snapshot_Date <= s.Period
 AND p.Metric = 'Average payments per registered patient'
QUALIFY row_number() OVER (
  PARTITION BY s.GP_Practice_Code, s.Period
  ORDER BY p.Effective_Snapshot_Date DESC NULLS LAST, p.Metric_Value DESC NULLS LAST, p.Contract_Type NULLS LAST,
           p.Dispensing_Practice NULLS LAST, p.Practice_Rurality NULLS LAST
) = 1
