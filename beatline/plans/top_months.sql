-- The k busiest occurrence months of each year, counting non-null report
-- numbers. Chained over the views registered by top_months_sql(), where
-- {EXPORT_DATE_SHAPE} is replaced by the strict export date pattern.
CREATE OR REPLACE TEMP VIEW beatline_incidents AS
SELECT dr_no, date_occ FROM beatline_older_export
UNION ALL
SELECT dr_no, date_occ FROM beatline_newer_export;

CREATE OR REPLACE TEMP VIEW beatline_occurrences AS
SELECT
  dr_no,
  CASE WHEN date_occ RLIKE '{EXPORT_DATE_SHAPE}'
       THEN try_to_date(substring(date_occ, 1, 10), 'MM/dd/yyyy') END AS occurred_on
FROM beatline_incidents;

CREATE OR REPLACE TEMP VIEW beatline_month_counts AS
SELECT year(occurred_on) AS year, month(occurred_on) AS month, count(dr_no) AS incident_count
FROM beatline_occurrences
GROUP BY year(occurred_on), month(occurred_on);

CREATE OR REPLACE TEMP VIEW beatline_ranked_months AS
SELECT year, month, incident_count,
       row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, month ASC) AS rank
FROM beatline_month_counts;

SELECT year, month, incident_count, rank
FROM beatline_ranked_months
WHERE rank <= :k
ORDER BY year ASC NULLS FIRST, rank ASC
