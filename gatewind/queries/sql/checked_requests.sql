-- Every distinct request with its converted features as the lists `categories` and `numbers`.
WITH parsed AS (
    SELECT DISTINCT request_id, received_at, if(json_valid(body), body, NULL) AS document,
        ['DepartureAirport', 'ArrivalAirport', 'DepartureCondition', 'ArrivalCondition'] AS category_names
    FROM prediction_requests
), named AS (
    SELECT *, (SELECT list(feature ORDER BY place) FROM {{numeric_features}}) AS number_names FROM parsed
), spelled AS (
    SELECT *,
        list_transform(category_names, lambda name: if(
            json_type(document, name) = 'VARCHAR', json_extract_string(document, name), NULL)) AS categories,
        list_transform(number_names, lambda name: if(
            regexp_full_match(json_extract_string(document, name), ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *'),
            try_cast(json_extract_string(document, name) AS DOUBLE), NULL)) AS doubles
    FROM named
), converted AS (
    SELECT *, list_transform(doubles, lambda x, place: if(
        isfinite(x) AND (place IN (1, 3, 4, 5, 6, 7, 9, 10, 11, 12) OR x = try_cast(x AS INT)), x, NULL)) AS numbers
    FROM spelled
)
SELECT request_id, received_at, category_names, categories, numbers,
    if(json_type(document) IS DISTINCT FROM 'OBJECT', 'body', coalesce(array_to_string(list_sort(
        list_filter(category_names, lambda name, place: categories[place] IS NULL)
        || list_filter(number_names, lambda name, place: numbers[place] IS NULL)), ','), '')) AS bad_fields
FROM converted
