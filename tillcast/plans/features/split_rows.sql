-- Feature rows with the split of their date.
-- uses: feature_table
SELECT feature_table.*,
       CASE WHEN from_end <= 28 THEN 'test' WHEN from_end <= 56 THEN 'validation' ELSE 'train' END AS split
FROM feature_table
JOIN (SELECT date, row_number() OVER (ORDER BY date DESC) AS from_end FROM feature_table GROUP BY date)
USING (date)
