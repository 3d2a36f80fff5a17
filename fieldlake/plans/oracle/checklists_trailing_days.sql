SELECT * FROM {{silver_checklists}}
WHERE event_date > DATE '2026-04-30' - INTERVAL 30 DAY AND event_date <= DATE '2026-04-30'
