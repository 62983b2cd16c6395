SELECT * FROM ${typed_cards} QUALIFY row_ord < max(row_ord) OVER (PARTITION BY source_file)
