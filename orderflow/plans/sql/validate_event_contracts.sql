-- Contract violations of each topic message: sorted distinct 'rule:field' codes; generated from the contracts.
WITH m AS (
    SELECT topic, msg_partition, msg_offset, CASE WHEN json_valid(msg_value) THEN msg_value END AS js FROM topic_messages
), c AS (
    SELECT topic, msg_partition, msg_offset,
           CASE WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN ['json:value']
                ELSE list_sort(list_distinct(list_filter(CASE topic
                        WHEN 'ecom.orders' THEN list_concat(
                [CASE WHEN json_type(js, '$.order_id') IS NULL THEN 'required:order_id' END, CASE WHEN json_type(js, '$.order_id') = 'NULL' THEN 'null:order_id' END, CASE WHEN (json_type(js, '$.order_id') IS NOT NULL AND json_type(js, '$.order_id') <> 'NULL') AND NOT (json_type(js, '$.order_id') = 'VARCHAR') THEN 'type:order_id' END],
                [CASE WHEN json_type(js, '$.customer_id') IS NULL THEN 'required:customer_id' END, CASE WHEN json_type(js, '$.customer_id') = 'NULL' THEN 'null:customer_id' END, CASE WHEN (json_type(js, '$.customer_id') IS NOT NULL AND json_type(js, '$.customer_id') <> 'NULL') AND NOT (json_type(js, '$.customer_id') = 'VARCHAR') THEN 'type:customer_id' END],
                [CASE WHEN json_type(js, '$.status') IS NULL THEN 'required:status' END, CASE WHEN json_type(js, '$.status') = 'NULL' THEN 'null:status' END, CASE WHEN (json_type(js, '$.status') IS NOT NULL AND json_type(js, '$.status') <> 'NULL') AND NOT (json_type(js, '$.status') = 'VARCHAR') THEN 'type:status' END, CASE WHEN ((json_type(js, '$.status') IS NOT NULL AND json_type(js, '$.status') <> 'NULL') AND json_type(js, '$.status') = 'VARCHAR') AND json_extract_string(js, '$.status') NOT IN ('pending', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled', 'returned') THEN 'enum:status' END],
                [CASE WHEN json_type(js, '$.items') IS NULL THEN 'required:items' END, CASE WHEN json_type(js, '$.items') = 'NULL' THEN 'null:items' END, CASE WHEN (json_type(js, '$.items') IS NOT NULL AND json_type(js, '$.items') <> 'NULL') AND NOT (json_type(js, '$.items') = 'ARRAY') THEN 'type:items' END],
                CASE WHEN ((json_type(js, '$.items') IS NOT NULL AND json_type(js, '$.items') <> 'NULL') AND json_type(js, '$.items') = 'ARRAY') THEN flatten(list_transform(json_extract(js, '$.items[*]'), lambda e: list_concat([CASE WHEN json_type(e, '$') = 'NULL' THEN 'null:items' END, CASE WHEN (json_type(e, '$') IS NOT NULL AND json_type(e, '$') <> 'NULL') AND NOT (json_type(e, '$') = 'OBJECT') THEN 'type:items' END], CASE WHEN ((json_type(e, '$') IS NOT NULL AND json_type(e, '$') <> 'NULL') AND json_type(e, '$') = 'OBJECT') THEN list_concat([CASE WHEN json_type(e, '$.product_id') IS NULL THEN 'required:items.product_id' END, CASE WHEN json_type(e, '$.product_id') = 'NULL' THEN 'null:items.product_id' END, CASE WHEN (json_type(e, '$.product_id') IS NOT NULL AND json_type(e, '$.product_id') <> 'NULL') AND NOT (json_type(e, '$.product_id') = 'VARCHAR') THEN 'type:items.product_id' END], [CASE WHEN json_type(e, '$.product_name') = 'NULL' THEN 'null:items.product_name' END, CASE WHEN (json_type(e, '$.product_name') IS NOT NULL AND json_type(e, '$.product_name') <> 'NULL') AND NOT (json_type(e, '$.product_name') = 'VARCHAR') THEN 'type:items.product_name' END], [CASE WHEN json_type(e, '$.category') = 'NULL' THEN 'null:items.category' END, CASE WHEN (json_type(e, '$.category') IS NOT NULL AND json_type(e, '$.category') <> 'NULL') AND NOT (json_type(e, '$.category') = 'VARCHAR') THEN 'type:items.category' END], [CASE WHEN json_type(e, '$.unit_price') = 'NULL' THEN 'null:items.unit_price' END, CASE WHEN (json_type(e, '$.unit_price') IS NOT NULL AND json_type(e, '$.unit_price') <> 'NULL') AND NOT (json_type(e, '$.unit_price') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.unit_price' END], [CASE WHEN json_type(e, '$.quantity') IS NULL THEN 'required:items.quantity' END, CASE WHEN json_type(e, '$.quantity') = 'NULL' THEN 'null:items.quantity' END, CASE WHEN (json_type(e, '$.quantity') IS NOT NULL AND json_type(e, '$.quantity') <> 'NULL') AND NOT ((json_type(e, '$.quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(e, '$.quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:items.quantity' END, CASE WHEN ((json_type(e, '$.quantity') IS NOT NULL AND json_type(e, '$.quantity') <> 'NULL') AND (json_type(e, '$.quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(e, '$.quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(e, '$.quantity') AS DOUBLE) < 1 THEN 'min:items.quantity' END], [CASE WHEN json_type(e, '$.discount') = 'NULL' THEN 'null:items.discount' END, CASE WHEN (json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND NOT (json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.discount' END, CASE WHEN ((json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.discount') AS DOUBLE) < 0 THEN 'min:items.discount' END, CASE WHEN ((json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.discount') AS DOUBLE) > 1 THEN 'max:items.discount' END], [CASE WHEN json_type(e, '$.line_total') IS NULL THEN 'required:items.line_total' END, CASE WHEN json_type(e, '$.line_total') = 'NULL' THEN 'null:items.line_total' END, CASE WHEN (json_type(e, '$.line_total') IS NOT NULL AND json_type(e, '$.line_total') <> 'NULL') AND NOT (json_type(e, '$.line_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.line_total' END, CASE WHEN ((json_type(e, '$.line_total') IS NOT NULL AND json_type(e, '$.line_total') <> 'NULL') AND json_type(e, '$.line_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.line_total') AS DOUBLE) < 0 THEN 'min:items.line_total' END]) ELSE [] END, CASE WHEN json_type(e) = 'OBJECT' THEN list_concat([CASE WHEN json_type(e, '$.product_id') IS NULL THEN 'required:items.product_id' END, CASE WHEN json_type(e, '$.product_id') = 'NULL' THEN 'null:items.product_id' END, CASE WHEN (json_type(e, '$.product_id') IS NOT NULL AND json_type(e, '$.product_id') <> 'NULL') AND NOT (json_type(e, '$.product_id') = 'VARCHAR') THEN 'type:items.product_id' END], [CASE WHEN json_type(e, '$.product_name') = 'NULL' THEN 'null:items.product_name' END, CASE WHEN (json_type(e, '$.product_name') IS NOT NULL AND json_type(e, '$.product_name') <> 'NULL') AND NOT (json_type(e, '$.product_name') = 'VARCHAR') THEN 'type:items.product_name' END], [CASE WHEN json_type(e, '$.category') = 'NULL' THEN 'null:items.category' END, CASE WHEN (json_type(e, '$.category') IS NOT NULL AND json_type(e, '$.category') <> 'NULL') AND NOT (json_type(e, '$.category') = 'VARCHAR') THEN 'type:items.category' END], [CASE WHEN json_type(e, '$.unit_price') = 'NULL' THEN 'null:items.unit_price' END, CASE WHEN (json_type(e, '$.unit_price') IS NOT NULL AND json_type(e, '$.unit_price') <> 'NULL') AND NOT (json_type(e, '$.unit_price') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.unit_price' END], [CASE WHEN json_type(e, '$.quantity') IS NULL THEN 'required:items.quantity' END, CASE WHEN json_type(e, '$.quantity') = 'NULL' THEN 'null:items.quantity' END, CASE WHEN (json_type(e, '$.quantity') IS NOT NULL AND json_type(e, '$.quantity') <> 'NULL') AND NOT ((json_type(e, '$.quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(e, '$.quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:items.quantity' END, CASE WHEN ((json_type(e, '$.quantity') IS NOT NULL AND json_type(e, '$.quantity') <> 'NULL') AND (json_type(e, '$.quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(e, '$.quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(e, '$.quantity') AS DOUBLE) < 1 THEN 'min:items.quantity' END], [CASE WHEN json_type(e, '$.discount') = 'NULL' THEN 'null:items.discount' END, CASE WHEN (json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND NOT (json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.discount' END, CASE WHEN ((json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.discount') AS DOUBLE) < 0 THEN 'min:items.discount' END, CASE WHEN ((json_type(e, '$.discount') IS NOT NULL AND json_type(e, '$.discount') <> 'NULL') AND json_type(e, '$.discount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.discount') AS DOUBLE) > 1 THEN 'max:items.discount' END], [CASE WHEN json_type(e, '$.line_total') IS NULL THEN 'required:items.line_total' END, CASE WHEN json_type(e, '$.line_total') = 'NULL' THEN 'null:items.line_total' END, CASE WHEN (json_type(e, '$.line_total') IS NOT NULL AND json_type(e, '$.line_total') <> 'NULL') AND NOT (json_type(e, '$.line_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:items.line_total' END, CASE WHEN ((json_type(e, '$.line_total') IS NOT NULL AND json_type(e, '$.line_total') <> 'NULL') AND json_type(e, '$.line_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(e, '$.line_total') AS DOUBLE) < 0 THEN 'min:items.line_total' END]) ELSE [] END))) ELSE [] END,
                [CASE WHEN json_type(js, '$.item_count') = 'NULL' THEN 'null:item_count' END, CASE WHEN (json_type(js, '$.item_count') IS NOT NULL AND json_type(js, '$.item_count') <> 'NULL') AND NOT ((json_type(js, '$.item_count') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.item_count') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:item_count' END, CASE WHEN ((json_type(js, '$.item_count') IS NOT NULL AND json_type(js, '$.item_count') <> 'NULL') AND (json_type(js, '$.item_count') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.item_count') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.item_count') AS DOUBLE) < 1 THEN 'min:item_count' END],
                [CASE WHEN json_type(js, '$.subtotal') = 'NULL' THEN 'null:subtotal' END, CASE WHEN (json_type(js, '$.subtotal') IS NOT NULL AND json_type(js, '$.subtotal') <> 'NULL') AND NOT (json_type(js, '$.subtotal') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:subtotal' END, CASE WHEN ((json_type(js, '$.subtotal') IS NOT NULL AND json_type(js, '$.subtotal') <> 'NULL') AND json_type(js, '$.subtotal') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.subtotal') AS DOUBLE) < 0 THEN 'min:subtotal' END],
                [CASE WHEN json_type(js, '$.tax') = 'NULL' THEN 'null:tax' END, CASE WHEN (json_type(js, '$.tax') IS NOT NULL AND json_type(js, '$.tax') <> 'NULL') AND NOT (json_type(js, '$.tax') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:tax' END, CASE WHEN ((json_type(js, '$.tax') IS NOT NULL AND json_type(js, '$.tax') <> 'NULL') AND json_type(js, '$.tax') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.tax') AS DOUBLE) < 0 THEN 'min:tax' END],
                [CASE WHEN json_type(js, '$.shipping_cost') = 'NULL' THEN 'null:shipping_cost' END, CASE WHEN (json_type(js, '$.shipping_cost') IS NOT NULL AND json_type(js, '$.shipping_cost') <> 'NULL') AND NOT (json_type(js, '$.shipping_cost') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:shipping_cost' END, CASE WHEN ((json_type(js, '$.shipping_cost') IS NOT NULL AND json_type(js, '$.shipping_cost') <> 'NULL') AND json_type(js, '$.shipping_cost') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.shipping_cost') AS DOUBLE) < 0 THEN 'min:shipping_cost' END],
                [CASE WHEN json_type(js, '$.order_total') IS NULL THEN 'required:order_total' END, CASE WHEN json_type(js, '$.order_total') = 'NULL' THEN 'null:order_total' END, CASE WHEN (json_type(js, '$.order_total') IS NOT NULL AND json_type(js, '$.order_total') <> 'NULL') AND NOT (json_type(js, '$.order_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:order_total' END, CASE WHEN ((json_type(js, '$.order_total') IS NOT NULL AND json_type(js, '$.order_total') <> 'NULL') AND json_type(js, '$.order_total') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.order_total') AS DOUBLE) < 0 THEN 'min:order_total' END],
                [CASE WHEN json_type(js, '$.currency') = 'NULL' THEN 'null:currency' END, CASE WHEN (json_type(js, '$.currency') IS NOT NULL AND json_type(js, '$.currency') <> 'NULL') AND NOT (json_type(js, '$.currency') = 'VARCHAR') THEN 'type:currency' END],
                [CASE WHEN json_type(js, '$.shipping_address') = 'NULL' THEN 'null:shipping_address' END, CASE WHEN (json_type(js, '$.shipping_address') IS NOT NULL AND json_type(js, '$.shipping_address') <> 'NULL') AND NOT (json_type(js, '$.shipping_address') = 'OBJECT') THEN 'type:shipping_address' END],
                CASE WHEN ((json_type(js, '$.shipping_address') IS NOT NULL AND json_type(js, '$.shipping_address') <> 'NULL') AND json_type(js, '$.shipping_address') = 'OBJECT') THEN list_concat([CASE WHEN json_type(js, '$.shipping_address.street') = 'NULL' THEN 'null:shipping_address.street' END, CASE WHEN (json_type(js, '$.shipping_address.street') IS NOT NULL AND json_type(js, '$.shipping_address.street') <> 'NULL') AND NOT (json_type(js, '$.shipping_address.street') = 'VARCHAR') THEN 'type:shipping_address.street' END], [CASE WHEN json_type(js, '$.shipping_address.city') = 'NULL' THEN 'null:shipping_address.city' END, CASE WHEN (json_type(js, '$.shipping_address.city') IS NOT NULL AND json_type(js, '$.shipping_address.city') <> 'NULL') AND NOT (json_type(js, '$.shipping_address.city') = 'VARCHAR') THEN 'type:shipping_address.city' END], [CASE WHEN json_type(js, '$.shipping_address.state') = 'NULL' THEN 'null:shipping_address.state' END, CASE WHEN (json_type(js, '$.shipping_address.state') IS NOT NULL AND json_type(js, '$.shipping_address.state') <> 'NULL') AND NOT (json_type(js, '$.shipping_address.state') = 'VARCHAR') THEN 'type:shipping_address.state' END], [CASE WHEN json_type(js, '$.shipping_address.zip_code') = 'NULL' THEN 'null:shipping_address.zip_code' END, CASE WHEN (json_type(js, '$.shipping_address.zip_code') IS NOT NULL AND json_type(js, '$.shipping_address.zip_code') <> 'NULL') AND NOT (json_type(js, '$.shipping_address.zip_code') = 'VARCHAR') THEN 'type:shipping_address.zip_code' END], [CASE WHEN json_type(js, '$.shipping_address.country') = 'NULL' THEN 'null:shipping_address.country' END, CASE WHEN (json_type(js, '$.shipping_address.country') IS NOT NULL AND json_type(js, '$.shipping_address.country') <> 'NULL') AND NOT (json_type(js, '$.shipping_address.country') = 'VARCHAR') THEN 'type:shipping_address.country' END]) ELSE [] END,
                [CASE WHEN json_type(js, '$.shipping_method') = 'NULL' THEN 'null:shipping_method' END, CASE WHEN (json_type(js, '$.shipping_method') IS NOT NULL AND json_type(js, '$.shipping_method') <> 'NULL') AND NOT (json_type(js, '$.shipping_method') = 'VARCHAR') THEN 'type:shipping_method' END, CASE WHEN ((json_type(js, '$.shipping_method') IS NOT NULL AND json_type(js, '$.shipping_method') <> 'NULL') AND json_type(js, '$.shipping_method') = 'VARCHAR') AND json_extract_string(js, '$.shipping_method') NOT IN ('standard', 'express', 'overnight', 'pickup') THEN 'enum:shipping_method' END],
                [CASE WHEN (json_type(js, '$.promo_code') IS NOT NULL AND json_type(js, '$.promo_code') <> 'NULL') AND NOT (json_type(js, '$.promo_code') = 'VARCHAR') THEN 'type:promo_code' END],
                [CASE WHEN json_type(js, '$.channel') = 'NULL' THEN 'null:channel' END, CASE WHEN (json_type(js, '$.channel') IS NOT NULL AND json_type(js, '$.channel') <> 'NULL') AND NOT (json_type(js, '$.channel') = 'VARCHAR') THEN 'type:channel' END, CASE WHEN ((json_type(js, '$.channel') IS NOT NULL AND json_type(js, '$.channel') <> 'NULL') AND json_type(js, '$.channel') = 'VARCHAR') AND json_extract_string(js, '$.channel') NOT IN ('web', 'mobile_app', 'marketplace', 'in_store') THEN 'enum:channel' END],
                [CASE WHEN json_type(js, '$.event_time') IS NULL THEN 'required:event_time' END, CASE WHEN json_type(js, '$.event_time') = 'NULL' THEN 'null:event_time' END, CASE WHEN (json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND NOT (json_type(js, '$.event_time') = 'VARCHAR') THEN 'type:event_time' END, CASE WHEN ((json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND json_type(js, '$.event_time') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') AND try_cast(json_extract_string(js, '$.event_time') AS timestamptz) IS NOT NULL), false) THEN 'format:event_time' END])
            WHEN 'ecom.payments' THEN list_concat(
                [CASE WHEN json_type(js, '$.payment_id') IS NULL THEN 'required:payment_id' END, CASE WHEN json_type(js, '$.payment_id') = 'NULL' THEN 'null:payment_id' END, CASE WHEN (json_type(js, '$.payment_id') IS NOT NULL AND json_type(js, '$.payment_id') <> 'NULL') AND NOT (json_type(js, '$.payment_id') = 'VARCHAR') THEN 'type:payment_id' END],
                [CASE WHEN json_type(js, '$.order_id') IS NULL THEN 'required:order_id' END, CASE WHEN json_type(js, '$.order_id') = 'NULL' THEN 'null:order_id' END, CASE WHEN (json_type(js, '$.order_id') IS NOT NULL AND json_type(js, '$.order_id') <> 'NULL') AND NOT (json_type(js, '$.order_id') = 'VARCHAR') THEN 'type:order_id' END],
                [CASE WHEN json_type(js, '$.customer_id') IS NULL THEN 'required:customer_id' END, CASE WHEN json_type(js, '$.customer_id') = 'NULL' THEN 'null:customer_id' END, CASE WHEN (json_type(js, '$.customer_id') IS NOT NULL AND json_type(js, '$.customer_id') <> 'NULL') AND NOT (json_type(js, '$.customer_id') = 'VARCHAR') THEN 'type:customer_id' END],
                [CASE WHEN json_type(js, '$.payment_method') IS NULL THEN 'required:payment_method' END, CASE WHEN json_type(js, '$.payment_method') = 'NULL' THEN 'null:payment_method' END, CASE WHEN (json_type(js, '$.payment_method') IS NOT NULL AND json_type(js, '$.payment_method') <> 'NULL') AND NOT (json_type(js, '$.payment_method') = 'VARCHAR') THEN 'type:payment_method' END, CASE WHEN ((json_type(js, '$.payment_method') IS NOT NULL AND json_type(js, '$.payment_method') <> 'NULL') AND json_type(js, '$.payment_method') = 'VARCHAR') AND json_extract_string(js, '$.payment_method') NOT IN ('credit_card', 'debit_card', 'paypal', 'apple_pay', 'google_pay', 'bank_transfer') THEN 'enum:payment_method' END],
                [CASE WHEN json_type(js, '$.payment_status') IS NULL THEN 'required:payment_status' END, CASE WHEN json_type(js, '$.payment_status') = 'NULL' THEN 'null:payment_status' END, CASE WHEN (json_type(js, '$.payment_status') IS NOT NULL AND json_type(js, '$.payment_status') <> 'NULL') AND NOT (json_type(js, '$.payment_status') = 'VARCHAR') THEN 'type:payment_status' END, CASE WHEN ((json_type(js, '$.payment_status') IS NOT NULL AND json_type(js, '$.payment_status') <> 'NULL') AND json_type(js, '$.payment_status') = 'VARCHAR') AND json_extract_string(js, '$.payment_status') NOT IN ('pending', 'authorized', 'captured', 'failed', 'refunded', 'disputed') THEN 'enum:payment_status' END],
                [CASE WHEN json_type(js, '$.amount') IS NULL THEN 'required:amount' END, CASE WHEN json_type(js, '$.amount') = 'NULL' THEN 'null:amount' END, CASE WHEN (json_type(js, '$.amount') IS NOT NULL AND json_type(js, '$.amount') <> 'NULL') AND NOT (json_type(js, '$.amount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:amount' END, CASE WHEN ((json_type(js, '$.amount') IS NOT NULL AND json_type(js, '$.amount') <> 'NULL') AND json_type(js, '$.amount') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.amount') AS DOUBLE) < 0 THEN 'min:amount' END],
                [CASE WHEN json_type(js, '$.currency') = 'NULL' THEN 'null:currency' END, CASE WHEN (json_type(js, '$.currency') IS NOT NULL AND json_type(js, '$.currency') <> 'NULL') AND NOT (json_type(js, '$.currency') = 'VARCHAR') THEN 'type:currency' END],
                [CASE WHEN json_type(js, '$.transaction_id') = 'NULL' THEN 'null:transaction_id' END, CASE WHEN (json_type(js, '$.transaction_id') IS NOT NULL AND json_type(js, '$.transaction_id') <> 'NULL') AND NOT (json_type(js, '$.transaction_id') = 'VARCHAR') THEN 'type:transaction_id' END],
                [CASE WHEN json_type(js, '$.gateway') = 'NULL' THEN 'null:gateway' END, CASE WHEN (json_type(js, '$.gateway') IS NOT NULL AND json_type(js, '$.gateway') <> 'NULL') AND NOT (json_type(js, '$.gateway') = 'VARCHAR') THEN 'type:gateway' END, CASE WHEN ((json_type(js, '$.gateway') IS NOT NULL AND json_type(js, '$.gateway') <> 'NULL') AND json_type(js, '$.gateway') = 'VARCHAR') AND json_extract_string(js, '$.gateway') NOT IN ('stripe', 'paypal', 'braintree', 'adyen', 'square') THEN 'enum:gateway' END],
                [CASE WHEN json_type(js, '$.gateway_response') = 'NULL' THEN 'null:gateway_response' END, CASE WHEN (json_type(js, '$.gateway_response') IS NOT NULL AND json_type(js, '$.gateway_response') <> 'NULL') AND NOT (json_type(js, '$.gateway_response') = 'VARCHAR') THEN 'type:gateway_response' END, CASE WHEN ((json_type(js, '$.gateway_response') IS NOT NULL AND json_type(js, '$.gateway_response') <> 'NULL') AND json_type(js, '$.gateway_response') = 'VARCHAR') AND json_extract_string(js, '$.gateway_response') NOT IN ('approved', 'declined', 'error') THEN 'enum:gateway_response' END],
                [CASE WHEN (json_type(js, '$.card_last_four') IS NOT NULL AND json_type(js, '$.card_last_four') <> 'NULL') AND NOT (json_type(js, '$.card_last_four') = 'VARCHAR') THEN 'type:card_last_four' END],
                [CASE WHEN json_type(js, '$.billing_address') = 'NULL' THEN 'null:billing_address' END, CASE WHEN (json_type(js, '$.billing_address') IS NOT NULL AND json_type(js, '$.billing_address') <> 'NULL') AND NOT (json_type(js, '$.billing_address') = 'OBJECT') THEN 'type:billing_address' END],
                CASE WHEN ((json_type(js, '$.billing_address') IS NOT NULL AND json_type(js, '$.billing_address') <> 'NULL') AND json_type(js, '$.billing_address') = 'OBJECT') THEN list_concat([CASE WHEN json_type(js, '$.billing_address.street') = 'NULL' THEN 'null:billing_address.street' END, CASE WHEN (json_type(js, '$.billing_address.street') IS NOT NULL AND json_type(js, '$.billing_address.street') <> 'NULL') AND NOT (json_type(js, '$.billing_address.street') = 'VARCHAR') THEN 'type:billing_address.street' END], [CASE WHEN json_type(js, '$.billing_address.city') = 'NULL' THEN 'null:billing_address.city' END, CASE WHEN (json_type(js, '$.billing_address.city') IS NOT NULL AND json_type(js, '$.billing_address.city') <> 'NULL') AND NOT (json_type(js, '$.billing_address.city') = 'VARCHAR') THEN 'type:billing_address.city' END], [CASE WHEN json_type(js, '$.billing_address.state') = 'NULL' THEN 'null:billing_address.state' END, CASE WHEN (json_type(js, '$.billing_address.state') IS NOT NULL AND json_type(js, '$.billing_address.state') <> 'NULL') AND NOT (json_type(js, '$.billing_address.state') = 'VARCHAR') THEN 'type:billing_address.state' END], [CASE WHEN json_type(js, '$.billing_address.zip_code') = 'NULL' THEN 'null:billing_address.zip_code' END, CASE WHEN (json_type(js, '$.billing_address.zip_code') IS NOT NULL AND json_type(js, '$.billing_address.zip_code') <> 'NULL') AND NOT (json_type(js, '$.billing_address.zip_code') = 'VARCHAR') THEN 'type:billing_address.zip_code' END], [CASE WHEN json_type(js, '$.billing_address.country') = 'NULL' THEN 'null:billing_address.country' END, CASE WHEN (json_type(js, '$.billing_address.country') IS NOT NULL AND json_type(js, '$.billing_address.country') <> 'NULL') AND NOT (json_type(js, '$.billing_address.country') = 'VARCHAR') THEN 'type:billing_address.country' END]) ELSE [] END,
                [CASE WHEN (json_type(js, '$.failure_reason') IS NOT NULL AND json_type(js, '$.failure_reason') <> 'NULL') AND NOT (json_type(js, '$.failure_reason') = 'VARCHAR') THEN 'type:failure_reason' END, CASE WHEN ((json_type(js, '$.failure_reason') IS NOT NULL AND json_type(js, '$.failure_reason') <> 'NULL') AND json_type(js, '$.failure_reason') = 'VARCHAR') AND json_extract_string(js, '$.failure_reason') NOT IN ('insufficient_funds', 'card_expired', 'fraud_suspected') THEN 'enum:failure_reason' END],
                [CASE WHEN json_type(js, '$.processing_time_ms') = 'NULL' THEN 'null:processing_time_ms' END, CASE WHEN (json_type(js, '$.processing_time_ms') IS NOT NULL AND json_type(js, '$.processing_time_ms') <> 'NULL') AND NOT ((json_type(js, '$.processing_time_ms') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.processing_time_ms') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:processing_time_ms' END, CASE WHEN ((json_type(js, '$.processing_time_ms') IS NOT NULL AND json_type(js, '$.processing_time_ms') <> 'NULL') AND (json_type(js, '$.processing_time_ms') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.processing_time_ms') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.processing_time_ms') AS DOUBLE) < 0 THEN 'min:processing_time_ms' END],
                [CASE WHEN json_type(js, '$.event_time') IS NULL THEN 'required:event_time' END, CASE WHEN json_type(js, '$.event_time') = 'NULL' THEN 'null:event_time' END, CASE WHEN (json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND NOT (json_type(js, '$.event_time') = 'VARCHAR') THEN 'type:event_time' END, CASE WHEN ((json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND json_type(js, '$.event_time') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') AND try_cast(json_extract_string(js, '$.event_time') AS timestamptz) IS NOT NULL), false) THEN 'format:event_time' END])
            WHEN 'ecom.customers' THEN list_concat(
                [CASE WHEN json_type(js, '$.customer_id') IS NULL THEN 'required:customer_id' END, CASE WHEN json_type(js, '$.customer_id') = 'NULL' THEN 'null:customer_id' END, CASE WHEN (json_type(js, '$.customer_id') IS NOT NULL AND json_type(js, '$.customer_id') <> 'NULL') AND NOT (json_type(js, '$.customer_id') = 'VARCHAR') THEN 'type:customer_id' END],
                [CASE WHEN json_type(js, '$.email') IS NULL THEN 'required:email' END, CASE WHEN json_type(js, '$.email') = 'NULL' THEN 'null:email' END, CASE WHEN (json_type(js, '$.email') IS NOT NULL AND json_type(js, '$.email') <> 'NULL') AND NOT (json_type(js, '$.email') = 'VARCHAR') THEN 'type:email' END, CASE WHEN ((json_type(js, '$.email') IS NOT NULL AND json_type(js, '$.email') <> 'NULL') AND json_type(js, '$.email') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.email'), '^[^@\s]+@[^@\s]+$'), false) THEN 'format:email' END],
                [CASE WHEN json_type(js, '$.first_name') IS NULL THEN 'required:first_name' END, CASE WHEN json_type(js, '$.first_name') = 'NULL' THEN 'null:first_name' END, CASE WHEN (json_type(js, '$.first_name') IS NOT NULL AND json_type(js, '$.first_name') <> 'NULL') AND NOT (json_type(js, '$.first_name') = 'VARCHAR') THEN 'type:first_name' END],
                [CASE WHEN json_type(js, '$.last_name') IS NULL THEN 'required:last_name' END, CASE WHEN json_type(js, '$.last_name') = 'NULL' THEN 'null:last_name' END, CASE WHEN (json_type(js, '$.last_name') IS NOT NULL AND json_type(js, '$.last_name') <> 'NULL') AND NOT (json_type(js, '$.last_name') = 'VARCHAR') THEN 'type:last_name' END],
                [CASE WHEN (json_type(js, '$.phone') IS NOT NULL AND json_type(js, '$.phone') <> 'NULL') AND NOT (json_type(js, '$.phone') = 'VARCHAR') THEN 'type:phone' END],
                [CASE WHEN (json_type(js, '$.date_of_birth') IS NOT NULL AND json_type(js, '$.date_of_birth') <> 'NULL') AND NOT (json_type(js, '$.date_of_birth') = 'VARCHAR') THEN 'type:date_of_birth' END, CASE WHEN ((json_type(js, '$.date_of_birth') IS NOT NULL AND json_type(js, '$.date_of_birth') <> 'NULL') AND json_type(js, '$.date_of_birth') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.date_of_birth'), '^\d{4}-\d{2}-\d{2}$') AND try_cast(json_extract_string(js, '$.date_of_birth') AS date) IS NOT NULL), false) THEN 'format:date_of_birth' END],
                [CASE WHEN (json_type(js, '$.gender') IS NOT NULL AND json_type(js, '$.gender') <> 'NULL') AND NOT (json_type(js, '$.gender') = 'VARCHAR') THEN 'type:gender' END, CASE WHEN ((json_type(js, '$.gender') IS NOT NULL AND json_type(js, '$.gender') <> 'NULL') AND json_type(js, '$.gender') = 'VARCHAR') AND json_extract_string(js, '$.gender') NOT IN ('M', 'F', 'Other', 'Prefer not to say') THEN 'enum:gender' END],
                [CASE WHEN json_type(js, '$.address') = 'NULL' THEN 'null:address' END, CASE WHEN (json_type(js, '$.address') IS NOT NULL AND json_type(js, '$.address') <> 'NULL') AND NOT (json_type(js, '$.address') = 'OBJECT') THEN 'type:address' END],
                CASE WHEN ((json_type(js, '$.address') IS NOT NULL AND json_type(js, '$.address') <> 'NULL') AND json_type(js, '$.address') = 'OBJECT') THEN list_concat([CASE WHEN json_type(js, '$.address.street') = 'NULL' THEN 'null:address.street' END, CASE WHEN (json_type(js, '$.address.street') IS NOT NULL AND json_type(js, '$.address.street') <> 'NULL') AND NOT (json_type(js, '$.address.street') = 'VARCHAR') THEN 'type:address.street' END], [CASE WHEN json_type(js, '$.address.city') = 'NULL' THEN 'null:address.city' END, CASE WHEN (json_type(js, '$.address.city') IS NOT NULL AND json_type(js, '$.address.city') <> 'NULL') AND NOT (json_type(js, '$.address.city') = 'VARCHAR') THEN 'type:address.city' END], [CASE WHEN json_type(js, '$.address.state') = 'NULL' THEN 'null:address.state' END, CASE WHEN (json_type(js, '$.address.state') IS NOT NULL AND json_type(js, '$.address.state') <> 'NULL') AND NOT (json_type(js, '$.address.state') = 'VARCHAR') THEN 'type:address.state' END], [CASE WHEN json_type(js, '$.address.zip_code') = 'NULL' THEN 'null:address.zip_code' END, CASE WHEN (json_type(js, '$.address.zip_code') IS NOT NULL AND json_type(js, '$.address.zip_code') <> 'NULL') AND NOT (json_type(js, '$.address.zip_code') = 'VARCHAR') THEN 'type:address.zip_code' END], [CASE WHEN json_type(js, '$.address.country') = 'NULL' THEN 'null:address.country' END, CASE WHEN (json_type(js, '$.address.country') IS NOT NULL AND json_type(js, '$.address.country') <> 'NULL') AND NOT (json_type(js, '$.address.country') = 'VARCHAR') THEN 'type:address.country' END]) ELSE [] END,
                [CASE WHEN json_type(js, '$.segment') = 'NULL' THEN 'null:segment' END, CASE WHEN (json_type(js, '$.segment') IS NOT NULL AND json_type(js, '$.segment') <> 'NULL') AND NOT (json_type(js, '$.segment') = 'VARCHAR') THEN 'type:segment' END, CASE WHEN ((json_type(js, '$.segment') IS NOT NULL AND json_type(js, '$.segment') <> 'NULL') AND json_type(js, '$.segment') = 'VARCHAR') AND json_extract_string(js, '$.segment') NOT IN ('bronze', 'silver', 'gold', 'platinum') THEN 'enum:segment' END],
                [CASE WHEN json_type(js, '$.signup_date') = 'NULL' THEN 'null:signup_date' END, CASE WHEN (json_type(js, '$.signup_date') IS NOT NULL AND json_type(js, '$.signup_date') <> 'NULL') AND NOT (json_type(js, '$.signup_date') = 'VARCHAR') THEN 'type:signup_date' END, CASE WHEN ((json_type(js, '$.signup_date') IS NOT NULL AND json_type(js, '$.signup_date') <> 'NULL') AND json_type(js, '$.signup_date') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.signup_date'), '^\d{4}-\d{2}-\d{2}$') AND try_cast(json_extract_string(js, '$.signup_date') AS date) IS NOT NULL), false) THEN 'format:signup_date' END],
                [CASE WHEN json_type(js, '$.is_active') = 'NULL' THEN 'null:is_active' END, CASE WHEN (json_type(js, '$.is_active') IS NOT NULL AND json_type(js, '$.is_active') <> 'NULL') AND NOT (json_type(js, '$.is_active') = 'BOOLEAN') THEN 'type:is_active' END],
                [CASE WHEN json_type(js, '$.event_time') IS NULL THEN 'required:event_time' END, CASE WHEN json_type(js, '$.event_time') = 'NULL' THEN 'null:event_time' END, CASE WHEN (json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND NOT (json_type(js, '$.event_time') = 'VARCHAR') THEN 'type:event_time' END, CASE WHEN ((json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND json_type(js, '$.event_time') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') AND try_cast(json_extract_string(js, '$.event_time') AS timestamptz) IS NOT NULL), false) THEN 'format:event_time' END])
            WHEN 'ecom.inventory' THEN list_concat(
                [CASE WHEN json_type(js, '$.inventory_id') IS NULL THEN 'required:inventory_id' END, CASE WHEN json_type(js, '$.inventory_id') = 'NULL' THEN 'null:inventory_id' END, CASE WHEN (json_type(js, '$.inventory_id') IS NOT NULL AND json_type(js, '$.inventory_id') <> 'NULL') AND NOT (json_type(js, '$.inventory_id') = 'VARCHAR') THEN 'type:inventory_id' END, CASE WHEN ((json_type(js, '$.inventory_id') IS NOT NULL AND json_type(js, '$.inventory_id') <> 'NULL') AND json_type(js, '$.inventory_id') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.inventory_id'), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'), false) THEN 'format:inventory_id' END],
                [CASE WHEN json_type(js, '$.product_id') IS NULL THEN 'required:product_id' END, CASE WHEN json_type(js, '$.product_id') = 'NULL' THEN 'null:product_id' END, CASE WHEN (json_type(js, '$.product_id') IS NOT NULL AND json_type(js, '$.product_id') <> 'NULL') AND NOT (json_type(js, '$.product_id') = 'VARCHAR') THEN 'type:product_id' END],
                [CASE WHEN json_type(js, '$.product_name') = 'NULL' THEN 'null:product_name' END, CASE WHEN (json_type(js, '$.product_name') IS NOT NULL AND json_type(js, '$.product_name') <> 'NULL') AND NOT (json_type(js, '$.product_name') = 'VARCHAR') THEN 'type:product_name' END],
                [CASE WHEN json_type(js, '$.category') = 'NULL' THEN 'null:category' END, CASE WHEN (json_type(js, '$.category') IS NOT NULL AND json_type(js, '$.category') <> 'NULL') AND NOT (json_type(js, '$.category') = 'VARCHAR') THEN 'type:category' END],
                [CASE WHEN json_type(js, '$.sku') = 'NULL' THEN 'null:sku' END, CASE WHEN (json_type(js, '$.sku') IS NOT NULL AND json_type(js, '$.sku') <> 'NULL') AND NOT (json_type(js, '$.sku') = 'VARCHAR') THEN 'type:sku' END],
                [CASE WHEN json_type(js, '$.warehouse_id') IS NULL THEN 'required:warehouse_id' END, CASE WHEN json_type(js, '$.warehouse_id') = 'NULL' THEN 'null:warehouse_id' END, CASE WHEN (json_type(js, '$.warehouse_id') IS NOT NULL AND json_type(js, '$.warehouse_id') <> 'NULL') AND NOT (json_type(js, '$.warehouse_id') = 'VARCHAR') THEN 'type:warehouse_id' END],
                [CASE WHEN json_type(js, '$.warehouse_location') = 'NULL' THEN 'null:warehouse_location' END, CASE WHEN (json_type(js, '$.warehouse_location') IS NOT NULL AND json_type(js, '$.warehouse_location') <> 'NULL') AND NOT (json_type(js, '$.warehouse_location') = 'VARCHAR') THEN 'type:warehouse_location' END, CASE WHEN ((json_type(js, '$.warehouse_location') IS NOT NULL AND json_type(js, '$.warehouse_location') <> 'NULL') AND json_type(js, '$.warehouse_location') = 'VARCHAR') AND json_extract_string(js, '$.warehouse_location') NOT IN ('US-EAST', 'US-WEST', 'US-CENTRAL', 'EU-WEST', 'APAC') THEN 'enum:warehouse_location' END],
                [CASE WHEN json_type(js, '$.quantity_on_hand') IS NULL THEN 'required:quantity_on_hand' END, CASE WHEN json_type(js, '$.quantity_on_hand') = 'NULL' THEN 'null:quantity_on_hand' END, CASE WHEN (json_type(js, '$.quantity_on_hand') IS NOT NULL AND json_type(js, '$.quantity_on_hand') <> 'NULL') AND NOT ((json_type(js, '$.quantity_on_hand') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.quantity_on_hand') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:quantity_on_hand' END, CASE WHEN ((json_type(js, '$.quantity_on_hand') IS NOT NULL AND json_type(js, '$.quantity_on_hand') <> 'NULL') AND (json_type(js, '$.quantity_on_hand') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.quantity_on_hand') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.quantity_on_hand') AS DOUBLE) < 0 THEN 'min:quantity_on_hand' END],
                [CASE WHEN json_type(js, '$.quantity_reserved') = 'NULL' THEN 'null:quantity_reserved' END, CASE WHEN (json_type(js, '$.quantity_reserved') IS NOT NULL AND json_type(js, '$.quantity_reserved') <> 'NULL') AND NOT ((json_type(js, '$.quantity_reserved') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.quantity_reserved') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:quantity_reserved' END, CASE WHEN ((json_type(js, '$.quantity_reserved') IS NOT NULL AND json_type(js, '$.quantity_reserved') <> 'NULL') AND (json_type(js, '$.quantity_reserved') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.quantity_reserved') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.quantity_reserved') AS DOUBLE) < 0 THEN 'min:quantity_reserved' END],
                [CASE WHEN json_type(js, '$.reorder_point') = 'NULL' THEN 'null:reorder_point' END, CASE WHEN (json_type(js, '$.reorder_point') IS NOT NULL AND json_type(js, '$.reorder_point') <> 'NULL') AND NOT ((json_type(js, '$.reorder_point') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.reorder_point') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:reorder_point' END, CASE WHEN ((json_type(js, '$.reorder_point') IS NOT NULL AND json_type(js, '$.reorder_point') <> 'NULL') AND (json_type(js, '$.reorder_point') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.reorder_point') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.reorder_point') AS DOUBLE) < 0 THEN 'min:reorder_point' END],
                [CASE WHEN json_type(js, '$.reorder_quantity') = 'NULL' THEN 'null:reorder_quantity' END, CASE WHEN (json_type(js, '$.reorder_quantity') IS NOT NULL AND json_type(js, '$.reorder_quantity') <> 'NULL') AND NOT ((json_type(js, '$.reorder_quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.reorder_quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:reorder_quantity' END, CASE WHEN ((json_type(js, '$.reorder_quantity') IS NOT NULL AND json_type(js, '$.reorder_quantity') <> 'NULL') AND (json_type(js, '$.reorder_quantity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.reorder_quantity') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.reorder_quantity') AS DOUBLE) < 0 THEN 'min:reorder_quantity' END],
                [CASE WHEN json_type(js, '$.unit_cost') = 'NULL' THEN 'null:unit_cost' END, CASE WHEN (json_type(js, '$.unit_cost') IS NOT NULL AND json_type(js, '$.unit_cost') <> 'NULL') AND NOT (json_type(js, '$.unit_cost') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) THEN 'type:unit_cost' END, CASE WHEN ((json_type(js, '$.unit_cost') IS NOT NULL AND json_type(js, '$.unit_cost') <> 'NULL') AND json_type(js, '$.unit_cost') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')) AND CAST(json_extract_string(js, '$.unit_cost') AS DOUBLE) < 0 THEN 'min:unit_cost' END],
                [CASE WHEN json_type(js, '$.last_restock_date') = 'NULL' THEN 'null:last_restock_date' END, CASE WHEN (json_type(js, '$.last_restock_date') IS NOT NULL AND json_type(js, '$.last_restock_date') <> 'NULL') AND NOT (json_type(js, '$.last_restock_date') = 'VARCHAR') THEN 'type:last_restock_date' END, CASE WHEN ((json_type(js, '$.last_restock_date') IS NOT NULL AND json_type(js, '$.last_restock_date') <> 'NULL') AND json_type(js, '$.last_restock_date') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.last_restock_date'), '^\d{4}-\d{2}-\d{2}$') AND try_cast(json_extract_string(js, '$.last_restock_date') AS date) IS NOT NULL), false) THEN 'format:last_restock_date' END],
                [CASE WHEN json_type(js, '$.supplier_id') = 'NULL' THEN 'null:supplier_id' END, CASE WHEN (json_type(js, '$.supplier_id') IS NOT NULL AND json_type(js, '$.supplier_id') <> 'NULL') AND NOT (json_type(js, '$.supplier_id') = 'VARCHAR') THEN 'type:supplier_id' END],
                [CASE WHEN json_type(js, '$.is_active') = 'NULL' THEN 'null:is_active' END, CASE WHEN (json_type(js, '$.is_active') IS NOT NULL AND json_type(js, '$.is_active') <> 'NULL') AND NOT (json_type(js, '$.is_active') = 'BOOLEAN') THEN 'type:is_active' END],
                [CASE WHEN json_type(js, '$.event_time') IS NULL THEN 'required:event_time' END, CASE WHEN json_type(js, '$.event_time') = 'NULL' THEN 'null:event_time' END, CASE WHEN (json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND NOT (json_type(js, '$.event_time') = 'VARCHAR') THEN 'type:event_time' END, CASE WHEN ((json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND json_type(js, '$.event_time') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') AND try_cast(json_extract_string(js, '$.event_time') AS timestamptz) IS NOT NULL), false) THEN 'format:event_time' END])
            WHEN 'ecom.clickstream' THEN list_concat(
                [CASE WHEN json_type(js, '$.event_id') IS NULL THEN 'required:event_id' END, CASE WHEN json_type(js, '$.event_id') = 'NULL' THEN 'null:event_id' END, CASE WHEN (json_type(js, '$.event_id') IS NOT NULL AND json_type(js, '$.event_id') <> 'NULL') AND NOT (json_type(js, '$.event_id') = 'VARCHAR') THEN 'type:event_id' END, CASE WHEN ((json_type(js, '$.event_id') IS NOT NULL AND json_type(js, '$.event_id') <> 'NULL') AND json_type(js, '$.event_id') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.event_id'), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'), false) THEN 'format:event_id' END],
                [CASE WHEN json_type(js, '$.session_id') IS NULL THEN 'required:session_id' END, CASE WHEN json_type(js, '$.session_id') = 'NULL' THEN 'null:session_id' END, CASE WHEN (json_type(js, '$.session_id') IS NOT NULL AND json_type(js, '$.session_id') <> 'NULL') AND NOT (json_type(js, '$.session_id') = 'VARCHAR') THEN 'type:session_id' END, CASE WHEN ((json_type(js, '$.session_id') IS NOT NULL AND json_type(js, '$.session_id') <> 'NULL') AND json_type(js, '$.session_id') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.session_id'), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'), false) THEN 'format:session_id' END],
                [CASE WHEN (json_type(js, '$.customer_id') IS NOT NULL AND json_type(js, '$.customer_id') <> 'NULL') AND NOT (json_type(js, '$.customer_id') = 'VARCHAR') THEN 'type:customer_id' END],
                [CASE WHEN (json_type(js, '$.anonymous_id') IS NOT NULL AND json_type(js, '$.anonymous_id') <> 'NULL') AND NOT (json_type(js, '$.anonymous_id') = 'VARCHAR') THEN 'type:anonymous_id' END, CASE WHEN ((json_type(js, '$.anonymous_id') IS NOT NULL AND json_type(js, '$.anonymous_id') <> 'NULL') AND json_type(js, '$.anonymous_id') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.anonymous_id'), '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'), false) THEN 'format:anonymous_id' END],
                [CASE WHEN json_type(js, '$.event_type') IS NULL THEN 'required:event_type' END, CASE WHEN json_type(js, '$.event_type') = 'NULL' THEN 'null:event_type' END, CASE WHEN (json_type(js, '$.event_type') IS NOT NULL AND json_type(js, '$.event_type') <> 'NULL') AND NOT (json_type(js, '$.event_type') = 'VARCHAR') THEN 'type:event_type' END, CASE WHEN ((json_type(js, '$.event_type') IS NOT NULL AND json_type(js, '$.event_type') <> 'NULL') AND json_type(js, '$.event_type') = 'VARCHAR') AND json_extract_string(js, '$.event_type') NOT IN ('page_view', 'product_view', 'add_to_cart', 'remove_from_cart', 'wishlist_add', 'search', 'checkout_start', 'checkout_complete', 'button_click', 'scroll') THEN 'enum:event_type' END],
                [CASE WHEN json_type(js, '$.page_type') IS NULL THEN 'required:page_type' END, CASE WHEN json_type(js, '$.page_type') = 'NULL' THEN 'null:page_type' END, CASE WHEN (json_type(js, '$.page_type') IS NOT NULL AND json_type(js, '$.page_type') <> 'NULL') AND NOT (json_type(js, '$.page_type') = 'VARCHAR') THEN 'type:page_type' END, CASE WHEN ((json_type(js, '$.page_type') IS NOT NULL AND json_type(js, '$.page_type') <> 'NULL') AND json_type(js, '$.page_type') = 'VARCHAR') AND json_extract_string(js, '$.page_type') NOT IN ('home', 'product', 'category', 'cart', 'checkout', 'search', 'account', 'wishlist') THEN 'enum:page_type' END],
                [CASE WHEN json_type(js, '$.page_url') = 'NULL' THEN 'null:page_url' END, CASE WHEN (json_type(js, '$.page_url') IS NOT NULL AND json_type(js, '$.page_url') <> 'NULL') AND NOT (json_type(js, '$.page_url') = 'VARCHAR') THEN 'type:page_url' END, CASE WHEN ((json_type(js, '$.page_url') IS NOT NULL AND json_type(js, '$.page_url') <> 'NULL') AND json_type(js, '$.page_url') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.page_url'), '^[A-Za-z][A-Za-z0-9+.\-]*:\S+$'), false) THEN 'format:page_url' END],
                [CASE WHEN (json_type(js, '$.referrer_url') IS NOT NULL AND json_type(js, '$.referrer_url') <> 'NULL') AND NOT (json_type(js, '$.referrer_url') = 'VARCHAR') THEN 'type:referrer_url' END, CASE WHEN ((json_type(js, '$.referrer_url') IS NOT NULL AND json_type(js, '$.referrer_url') <> 'NULL') AND json_type(js, '$.referrer_url') = 'VARCHAR') AND NOT coalesce(regexp_matches(json_extract_string(js, '$.referrer_url'), '^[A-Za-z][A-Za-z0-9+.\-]*:\S+$'), false) THEN 'format:referrer_url' END],
                [CASE WHEN (json_type(js, '$.product_id') IS NOT NULL AND json_type(js, '$.product_id') <> 'NULL') AND NOT (json_type(js, '$.product_id') = 'VARCHAR') THEN 'type:product_id' END],
                [CASE WHEN (json_type(js, '$.search_query') IS NOT NULL AND json_type(js, '$.search_query') <> 'NULL') AND NOT (json_type(js, '$.search_query') = 'ARRAY') THEN 'type:search_query' END],
                CASE WHEN ((json_type(js, '$.search_query') IS NOT NULL AND json_type(js, '$.search_query') <> 'NULL') AND json_type(js, '$.search_query') = 'ARRAY') THEN flatten(list_transform(json_extract(js, '$.search_query[*]'), lambda e: list_concat([CASE WHEN json_type(e, '$') = 'NULL' THEN 'null:search_query' END, CASE WHEN (json_type(e, '$') IS NOT NULL AND json_type(e, '$') <> 'NULL') AND NOT (json_type(e, '$') = 'VARCHAR') THEN 'type:search_query' END]))) ELSE [] END,
                [CASE WHEN json_type(js, '$.device_type') = 'NULL' THEN 'null:device_type' END, CASE WHEN (json_type(js, '$.device_type') IS NOT NULL AND json_type(js, '$.device_type') <> 'NULL') AND NOT (json_type(js, '$.device_type') = 'VARCHAR') THEN 'type:device_type' END, CASE WHEN ((json_type(js, '$.device_type') IS NOT NULL AND json_type(js, '$.device_type') <> 'NULL') AND json_type(js, '$.device_type') = 'VARCHAR') AND json_extract_string(js, '$.device_type') NOT IN ('desktop', 'mobile', 'tablet') THEN 'enum:device_type' END],
                [CASE WHEN json_type(js, '$.browser') = 'NULL' THEN 'null:browser' END, CASE WHEN (json_type(js, '$.browser') IS NOT NULL AND json_type(js, '$.browser') <> 'NULL') AND NOT (json_type(js, '$.browser') = 'VARCHAR') THEN 'type:browser' END, CASE WHEN ((json_type(js, '$.browser') IS NOT NULL AND json_type(js, '$.browser') <> 'NULL') AND json_type(js, '$.browser') = 'VARCHAR') AND json_extract_string(js, '$.browser') NOT IN ('Chrome', 'Firefox', 'Safari', 'Edge') THEN 'enum:browser' END],
                [CASE WHEN json_type(js, '$.os') = 'NULL' THEN 'null:os' END, CASE WHEN (json_type(js, '$.os') IS NOT NULL AND json_type(js, '$.os') <> 'NULL') AND NOT (json_type(js, '$.os') = 'VARCHAR') THEN 'type:os' END, CASE WHEN ((json_type(js, '$.os') IS NOT NULL AND json_type(js, '$.os') <> 'NULL') AND json_type(js, '$.os') = 'VARCHAR') AND json_extract_string(js, '$.os') NOT IN ('Windows', 'macOS', 'iOS', 'Android', 'Linux') THEN 'enum:os' END],
                [CASE WHEN json_type(js, '$.ip_address') = 'NULL' THEN 'null:ip_address' END, CASE WHEN (json_type(js, '$.ip_address') IS NOT NULL AND json_type(js, '$.ip_address') <> 'NULL') AND NOT (json_type(js, '$.ip_address') = 'VARCHAR') THEN 'type:ip_address' END],
                [CASE WHEN json_type(js, '$.country') = 'NULL' THEN 'null:country' END, CASE WHEN (json_type(js, '$.country') IS NOT NULL AND json_type(js, '$.country') <> 'NULL') AND NOT (json_type(js, '$.country') = 'VARCHAR') THEN 'type:country' END],
                [CASE WHEN json_type(js, '$.city') = 'NULL' THEN 'null:city' END, CASE WHEN (json_type(js, '$.city') IS NOT NULL AND json_type(js, '$.city') <> 'NULL') AND NOT (json_type(js, '$.city') = 'VARCHAR') THEN 'type:city' END],
                [CASE WHEN json_type(js, '$.time_on_page_sec') = 'NULL' THEN 'null:time_on_page_sec' END, CASE WHEN (json_type(js, '$.time_on_page_sec') IS NOT NULL AND json_type(js, '$.time_on_page_sec') <> 'NULL') AND NOT ((json_type(js, '$.time_on_page_sec') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.time_on_page_sec') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:time_on_page_sec' END, CASE WHEN ((json_type(js, '$.time_on_page_sec') IS NOT NULL AND json_type(js, '$.time_on_page_sec') <> 'NULL') AND (json_type(js, '$.time_on_page_sec') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.time_on_page_sec') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.time_on_page_sec') AS DOUBLE) < 0 THEN 'min:time_on_page_sec' END],
                [CASE WHEN json_type(js, '$.scroll_depth_pct') = 'NULL' THEN 'null:scroll_depth_pct' END, CASE WHEN (json_type(js, '$.scroll_depth_pct') IS NOT NULL AND json_type(js, '$.scroll_depth_pct') <> 'NULL') AND NOT ((json_type(js, '$.scroll_depth_pct') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.scroll_depth_pct') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) THEN 'type:scroll_depth_pct' END, CASE WHEN ((json_type(js, '$.scroll_depth_pct') IS NOT NULL AND json_type(js, '$.scroll_depth_pct') <> 'NULL') AND (json_type(js, '$.scroll_depth_pct') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.scroll_depth_pct') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.scroll_depth_pct') AS DOUBLE) < 0 THEN 'min:scroll_depth_pct' END, CASE WHEN ((json_type(js, '$.scroll_depth_pct') IS NOT NULL AND json_type(js, '$.scroll_depth_pct') <> 'NULL') AND (json_type(js, '$.scroll_depth_pct') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') AND regexp_matches(CAST(json_extract(js, '$.scroll_depth_pct') AS VARCHAR), '^-?[0-9]+(\.0+)?$'))) AND CAST(json_extract_string(js, '$.scroll_depth_pct') AS DOUBLE) > 100 THEN 'max:scroll_depth_pct' END],
                [CASE WHEN (json_type(js, '$.utm_source') IS NOT NULL AND json_type(js, '$.utm_source') <> 'NULL') AND NOT (json_type(js, '$.utm_source') = 'VARCHAR') THEN 'type:utm_source' END],
                [CASE WHEN (json_type(js, '$.utm_medium') IS NOT NULL AND json_type(js, '$.utm_medium') <> 'NULL') AND NOT (json_type(js, '$.utm_medium') = 'VARCHAR') THEN 'type:utm_medium' END],
                [CASE WHEN (json_type(js, '$.utm_campaign') IS NOT NULL AND json_type(js, '$.utm_campaign') <> 'NULL') AND NOT (json_type(js, '$.utm_campaign') = 'VARCHAR') THEN 'type:utm_campaign' END],
                [CASE WHEN json_type(js, '$.event_time') IS NULL THEN 'required:event_time' END, CASE WHEN json_type(js, '$.event_time') = 'NULL' THEN 'null:event_time' END, CASE WHEN (json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND NOT (json_type(js, '$.event_time') = 'VARCHAR') THEN 'type:event_time' END, CASE WHEN ((json_type(js, '$.event_time') IS NOT NULL AND json_type(js, '$.event_time') <> 'NULL') AND json_type(js, '$.event_time') = 'VARCHAR') AND NOT coalesce((regexp_matches(json_extract_string(js, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') AND try_cast(json_extract_string(js, '$.event_time') AS timestamptz) IS NOT NULL), false) THEN 'format:event_time' END])
            ELSE [] END, lambda x: x IS NOT NULL)))
           END AS violations
    FROM m
)
SELECT topic, msg_partition, msg_offset, CAST(violations AS VARCHAR[]) AS violations, len(violations) = 0 AS is_valid FROM c
