SELECT figure_id, population_category, category_order, population_millions FROM figures
