-- Each distinct response, with the JSON types of its body and of the body's daily member.
SELECT *, json_type(document) AS body_type, json_type(document, '$.daily') AS daily_type,
    if(daily_type = 'OBJECT', json_extract(document, '$.daily'), NULL) AS daily
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS document FROM weather_responses)
