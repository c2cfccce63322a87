WITH vectors AS (
    SELECT ts_ns, list_sum([charge FOR charge IN charges IF isfinite(charge)]) AS slot_sum,
        len([charge FOR charge IN charges IF isfinite(charge) AND charge > 0])::INT AS filled_slots
    FROM machine_samples WHERE charges IS NOT NULL
)
SELECT v.*, charge_a, a.ts_ns - v.ts_ns AS offset_ns, slot_sum / nullif(charge_a, 0) AS ratio
FROM vectors v LEFT JOIN (SELECT ts_ns, charge_a FROM machine_samples WHERE charge_a IS NOT NULL) a
    ON a.ts_ns BETWEEN v.ts_ns - 1000000000 AND v.ts_ns + 1000000000
QUALIFY row_number() OVER (PARTITION BY v.ts_ns ORDER BY abs(offset_ns), offset_ns) = 1
