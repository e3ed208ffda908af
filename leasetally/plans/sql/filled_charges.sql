SELECT * FROM extra_items WHERE list_count([source_key, description, quantity]) >= 2
