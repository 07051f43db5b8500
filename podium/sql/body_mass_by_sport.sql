SELECT Sport, count(*) AS measured, median(Weight / pow(Height / 100, 2)) AS bmi_median
FROM athlete_events WHERE Height > 0 AND Weight > 0 AND Sport IS NOT NULL GROUP BY Sport
