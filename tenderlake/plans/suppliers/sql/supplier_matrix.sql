SELECT supplier_id, variable, raw, transformed, z FROM scaled_variables WHERE established
