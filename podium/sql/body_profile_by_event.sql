-- uses warehouse
measured_lines AS (
    SELECT *, coalesce(Height > 0 AND isfinite(Height) AND Weight > 0 AND isfinite(Weight), false) AS ok
    FROM athlete_events WHERE line_no IN (SELECT line_no FROM entry_clean)
)
SELECT Sport, Season, Event, Sex, count(*) FILTER (WHERE ok) AS measured,
       avg(Height) FILTER (WHERE ok) AS height_mean,
       quantile_cont(Height, 0.25) FILTER (WHERE ok) AS height_q1,
       quantile_cont(Height, 0.5) FILTER (WHERE ok) AS height_median,
       quantile_cont(Height, 0.75) FILTER (WHERE ok) AS height_q3,
       avg(Weight) FILTER (WHERE ok) AS weight_mean,
       quantile_cont(Weight, 0.25) FILTER (WHERE ok) AS weight_q1,
       quantile_cont(Weight, 0.5) FILTER (WHERE ok) AS weight_median,
       quantile_cont(Weight, 0.75) FILTER (WHERE ok) AS weight_q3,
       avg(Weight / (Height / 100) ** 2) FILTER (WHERE ok) AS bmi_mean,
       quantile_cont(Weight / (Height / 100) ** 2, 0.25) FILTER (WHERE ok) AS bmi_q1,
       quantile_cont(Weight / (Height / 100) ** 2, 0.5) FILTER (WHERE ok) AS bmi_median,
       quantile_cont(Weight / (Height / 100) ** 2, 0.75) FILTER (WHERE ok) AS bmi_q3
FROM measured_lines GROUP BY Sport, Season, Event, Sex
