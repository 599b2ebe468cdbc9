SELECT complaint_id, make, model, model_year, component, city, state, injuries, deaths FROM complaints
