SELECT * FROM {{silver_interaction}} WHERE lower(bird) IN ('kakakaka')
