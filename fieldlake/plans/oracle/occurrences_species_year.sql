SELECT * FROM {{silver_occurrences}} WHERE species = 'Merulopsis magnicauda' AND year = 2025
