SELECT * FROM {{channel_scd3}} WHERE regiao_anterior IS NOT NULL
