SELECT q1, q3, q3 - q1 AS iqr, mean, q3 + 1.0 * (q3 - q1) AS upper FROM fence
