-- uses warehouse
SELECT Sport, Sex, count(Age) AS with_age, min(Age) AS min_age, max(Age) AS max_age,
       CAST(median(Age) AS DOUBLE) AS median_age, avg(Age) AS mean_age
FROM entry_clean GROUP BY Sport, Sex
