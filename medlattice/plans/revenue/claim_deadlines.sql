-- Each dated claim with its day 90 and the tenth weekday after it, found by counting days off.
SELECT *,
    service_date + 90 AS day90,
    list_filter([service_date + 90 + n::INT FOR n IN range(1, 15)], lambda d: isodow(d) <= 5)[10] AS due_date
FROM claims
WHERE service_date IS NOT NULL
