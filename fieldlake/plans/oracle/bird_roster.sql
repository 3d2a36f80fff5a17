SELECT DISTINCT 'water_tube' AS table_name, bird FROM {{silver_water_tube}} WHERE bird IS NOT NULL
UNION ALL SELECT DISTINCT 'color_test', bird FROM {{silver_color_test}} WHERE bird IS NOT NULL
UNION ALL SELECT DISTINCT 'interaction', bird FROM {{silver_interaction}} WHERE bird IS NOT NULL
