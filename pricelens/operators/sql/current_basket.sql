-- needs: CUBE, _current_basket
SELECT panel_id, period, category_name, level, rate, weight, contribution, source_pos FROM _current_basket
