SELECT station_id, day, q, tp_interp, flux_kg_day, inv_q FROM river_flux
