SELECT * FROM {{silver_checklists}} ORDER BY checklist_id LIMIT 5
