-- Segment mart rows of the selected years and brackets.
SELECT * FROM mart_customer_segments
