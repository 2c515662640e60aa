-- ri recommendation all terms (DuckDB; standard report parameters)
WITH docs AS (
    SELECT response_id, service,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.Recommendations') END AS recs
    FROM ri_recommendation_responses
), r AS (
    SELECT response_id, service, ri, json_extract(recs, '$[' || ri || ']') AS rec
    FROM (SELECT *, unnest(range(0, CASE WHEN json_type(recs) = 'ARRAY' THEN CAST(json_array_length(recs) AS BIGINT) ELSE 0 END)) AS ri FROM docs)
), d AS (
    SELECT *, json_extract(rec, '$.RecommendationDetails') AS arr FROM r
), di AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM d
)
SELECT response_id, service, CAST(ri AS INTEGER) AS recommendation_index, CAST(i AS INTEGER) AS detail_index,
       json_extract_string(rec, '$.TermInYears') AS term, json_extract_string(rec, '$.PaymentOption') AS payment,
       json_extract_string(det, '$.AccountId') AS account_id,
           coalesce(json_extract_string(det, '$.InstanceDetails.ElastiCacheInstanceDetails.NodeType'), json_extract_string(det, '$.InstanceDetails.RDSInstanceDetails.InstanceType')) AS instance_type,
           coalesce(json_extract_string(det, '$.InstanceDetails.ElastiCacheInstanceDetails.ProductDescription'), json_extract_string(det, '$.InstanceDetails.RDSInstanceDetails.DatabaseEngine')) AS engine,
           TRY_CAST(trim(json_extract_string(det, '$.AverageUtilization')) AS DOUBLE) AS average_utilization,
           TRY_CAST(trim(json_extract_string(det, '$.RecommendedNumberOfInstancesToPurchase')) AS DOUBLE) AS quantity,
           TRY_CAST(trim(json_extract_string(det, '$.RecommendedNormalizedUnitsToPurchase')) AS DOUBLE) AS normalized_units,
           TRY_CAST(trim(json_extract_string(det, '$.EstimatedMonthlySavingsAmount')) AS DOUBLE) AS monthly_savings,
           TRY_CAST(trim(json_extract_string(det, '$.EstimatedBreakEvenInMonths')) AS DOUBLE) AS break_even_months
FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS det FROM di)
