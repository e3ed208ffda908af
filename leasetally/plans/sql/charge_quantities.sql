SELECT item_id, quantity,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]{1,9}(\.[0-9]+)?')
            THEN split_part(trim(quantity, ' '), '.', 1)::BIGINT END AS billed_quantity
FROM extra_items
