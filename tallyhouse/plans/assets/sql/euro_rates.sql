SELECT instrument, rate_date, rate
FROM market_rates
WHERE rate_type = 'FX' AND currency = 'EUR'
QUALIFY row_number() OVER (PARTITION BY instrument, rate_date ORDER BY created_ts DESC NULLS LAST, rate DESC) = 1
