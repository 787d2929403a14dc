SELECT sum(amount)::DOUBLE AS revenue FROM history_sales
