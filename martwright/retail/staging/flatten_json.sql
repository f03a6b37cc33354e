WITH documents AS (
    SELECT event_id, loaded_at, if(json_valid(event_properties), event_properties, NULL) AS doc FROM raw_events
)
SELECT event_id, loaded_at,
       if(json_type(doc, '$.page') = 'VARCHAR', doc ->> '$.page', NULL) AS page,
       if(json_type(doc, '$.term') = 'VARCHAR', doc ->> '$.term', NULL) AS term,
       if(json_type(doc, '$.device.os') = 'VARCHAR', doc ->> '$.device.os', NULL) AS device_os,
       if(json_type(doc, '$.device.screen.width') LIKE '%BIGINT',
          TRY_CAST(doc ->> '$.device.screen.width' AS BIGINT), NULL) AS device_screen_width,
       if(json_type(doc, '$.cart.units') LIKE '%BIGINT', TRY_CAST(doc ->> '$.cart.units' AS BIGINT),
           NULL) AS cart_units,
       if(json_type(doc, '$.cart.value_cents') LIKE '%BIGINT',
          TRY_CAST(doc ->> '$.cart.value_cents' AS BIGINT), NULL) AS cart_value_cents
FROM documents
