-- From `texts` with the five text columns to `typed`, which adds the payment columns and `bad_columns`.
number_parts AS (
    SELECT text, regexp_extract(
        text, '^ *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$', ['sign', 'whole', 'fraction', 'exponent']
    ) AS part
    FROM (SELECT DISTINCT unnest([user_text, product_text, amount_text]) AS text FROM texts)
),
number_digits AS (
    SELECT text, places, part.sign AS sign,
        ltrim(part.whole || part.fraction, '0') AS digits,
        length(digits) - length(part.fraction) + coalesce(try_cast(part.exponent AS DOUBLE), 0) + places AS kept
    FROM (SELECT *, unnest([0, 2]) AS places FROM number_parts)
    WHERE part.whole || part.fraction != ''
),
numbers AS (
    SELECT text, places, if(sign = '-', -1, 1) * CASE
        WHEN digits = '' OR kept < 0 THEN 0
        WHEN kept <= 12 THEN (rpad(digits, kept::INT + 1, '0')::BIGINT + 5) // 10
        END AS units
    FROM number_digits
),
ids AS (SELECT text, units FROM numbers WHERE places = 0 AND units BETWEEN -2147483648 AND 2147483647),
amounts AS (SELECT text, try_cast(units * 0.01 AS DECIMAL(10, 2)) AS amount FROM numbers WHERE places = 2),
time_parts AS (
    SELECT text, regexp_extract(
        text,
        '^ *([0-9/-]+|[A-Za-z]{3} \d\d?, \d{4})'
        || '(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?: ([AaPp])[Mm]|Z|([+-])(\d\d):(\d\d))?)? *$',
        ['day', 'hh', 'mm', 'ss', 'fraction', 'half', 'sign', 'zone_hh', 'zone_mm']
    ) AS part
    FROM (SELECT DISTINCT time_text AS text FROM texts)
),
time_values AS (
    SELECT text, upper(part.half) AS half,
        CASE
            WHEN part.day SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(part.day, '%Y-%m-%d')
            WHEN part.day SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(part.day, '%Y/%m/%d')
            WHEN part.day SIMILAR TO '\d\d?/\d\d?/\d{4}'
                THEN coalesce(try_strptime(part.day, '%m/%d/%Y'), try_strptime(part.day, '%d/%m/%Y'))
            WHEN part.day SIMILAR TO '\d{8}' THEN try_strptime(part.day, '%Y%m%d')
            ELSE try_strptime(part.day, '%b %d, %Y')
        END AS midnight,
        ('0' || part.hh)::BIGINT AS hh, ('0' || part.mm)::BIGINT AS mm, ('0' || part.ss)::BIGINT AS ss,
        rpad(part.fraction, 6, '0')::BIGINT AS micros,
        ('0' || part.zone_mm)::BIGINT AS zone_mm,
        if(part.sign = '-', -1, 1) * (('0' || part.zone_hh)::BIGINT * 60 + zone_mm) AS ahead
    FROM time_parts
),
times AS (
    SELECT text, midnight + to_microseconds(
        ((CASE half WHEN 'A' THEN hh % 12 WHEN 'P' THEN hh % 12 + 12 ELSE hh END * 60 + mm - ahead) * 60 + ss) * 1000000
        + micros
    ) AS moment
    FROM time_values
    WHERE year(midnight) BETWEEN 1678 AND 2261 AND hh <= 23 AND mm <= 59 AND ss <= 59
        AND (half = '' OR hh BETWEEN 1 AND 12) AND zone_mm <= 59 AND abs(ahead) <= 18 * 60
),
typed AS (
    SELECT texts.*,
        CASE WHEN regexp_replace(key_text, '^\{(.*)\}$', '\1') SIMILAR TO '([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}'
            THEN regexp_replace(key_text, '[-{}]', '', 'g')::UUID::VARCHAR END AS transaction_id,
        users.units AS user_id, products.units AS product_id,
        times.moment AS transaction_time, amounts.amount AS transaction_amount,
        list_filter([
            if(transaction_id IS NULL, 'transaction_id', NULL),
            if(user_id IS NULL AND user_text NOT IN {{null_markers}}, 'user_id', NULL),
            if(product_id IS NULL AND product_text NOT IN {{null_markers}}, 'product_id', NULL),
            if(transaction_time IS NULL AND time_text NOT IN {{null_markers}}, 'timestamp', NULL),
            if(transaction_amount IS NULL AND amount_text NOT IN {{null_markers}}, 'transaction_amount', NULL)
        ], lambda name: name IS NOT NULL) AS bad_columns
    FROM texts
    LEFT JOIN ids AS users ON users.text = user_text
    LEFT JOIN ids AS products ON products.text = product_text
    LEFT JOIN times ON times.text = time_text
    LEFT JOIN amounts ON amounts.text = amount_text
)
