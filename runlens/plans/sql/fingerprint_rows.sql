-- SHA-256 of the compact JSON array of each customer's values as strings, NULL kept as null.
SELECT c_custkey,
       sha256(to_json([CAST(c_custkey AS VARCHAR), c_name, CAST(c_nationkey AS VARCHAR),
                       CAST(CAST(round(CAST(c_acctbal AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS VARCHAR),
                       c_mktsegment])) AS row_hash
FROM customer
