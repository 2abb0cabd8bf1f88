-- month_on_month: written straight from the definition, for comparison with the Spark job.
WITH nat AS (
  SELECT Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'MALE' THEN Size ELSE 0 END) AS BIGINT) AS Male_Count,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'FEMALE' THEN Size ELSE 0 END) AS BIGINT) AS Female_Count
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2023-06-01' GROUP BY Effective_Snapshot_Date
),
l AS (SELECT Period, Total_Size, lag(Total_Size) OVER (ORDER BY Period) AS prev FROM nat)
SELECT Period, strftime(Period, '%b %Y') AS Month_Label, Total_Size, Total_Size - prev AS number_change,
       CAST(Total_Size - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) AS pct_change
FROM l
