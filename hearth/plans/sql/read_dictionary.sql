-- The column dictionary with theme and detail lower-cased.
SELECT CAST(line_no AS INTEGER) AS line_no, column_name, lower(vertical) AS vertical, lower(detail) AS detail FROM verticals
