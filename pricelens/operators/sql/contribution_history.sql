-- needs: CUBE, _basket_history, _ranking_history
SELECT * FROM _ranking_history
