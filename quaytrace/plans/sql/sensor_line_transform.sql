-- First two fields of comma-separated lines whose third field is exactly '3'.
SELECT s[1] AS f0, s[2] AS f1
FROM (SELECT value, string_split(value, ',') AS s FROM sensor_lines)
WHERE value <> '' AND len(s) >= 3 AND s[3] = '3'
