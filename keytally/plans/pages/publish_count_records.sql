SELECT page, printf('%016X', views) AS value_hex, page || '=' || views AS line FROM {{page_view_count}}
