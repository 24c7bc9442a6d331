lambda j: if(json_type(j) IN ('BIGINT', 'UBIGINT'), try_cast(j::VARCHAR AS BIGINT), NULL)
