SELECT tabela, ano_mes, due AS expected_rows, due AS stored_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS unexpected_rows
FROM due_rows
